SELECT record_id, lat_bucket, lon_bucket FROM featured_fires
