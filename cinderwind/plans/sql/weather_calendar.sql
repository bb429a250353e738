SELECT record_id, day, day_of_week, week_of_year, quarter FROM featured_reports
