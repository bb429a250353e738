SELECT * FROM report_series
