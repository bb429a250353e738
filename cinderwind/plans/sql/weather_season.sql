SELECT record_id, season FROM featured_reports
