SELECT record_id, station, date_ts, rolling_avg_temp_7, rolling_std_temp_7 FROM report_series
