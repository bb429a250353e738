SELECT * FROM featured_reports
