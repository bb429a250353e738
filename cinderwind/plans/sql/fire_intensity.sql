SELECT record_id, fire_intensity_score, high_brightness, high_frp FROM featured_fires
