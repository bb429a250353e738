SELECT record_id, is_night FROM featured_fires
