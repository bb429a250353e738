SELECT record_id, confidence_numeric FROM featured_fires
