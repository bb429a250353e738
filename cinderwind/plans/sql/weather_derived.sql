SELECT record_id, temp_range, pressure_delta, wind_gust_ratio FROM featured_reports
