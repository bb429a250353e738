SELECT record_id, base_date, clean_hour, event_timestamp, event_hour, event_month, event_day_of_week
FROM featured_fires
