SELECT record_id, is_heatwave, is_heavy_rain, is_high_wind FROM featured_reports
