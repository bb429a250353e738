SELECT record_id, station, date_ts, temp_lag_1, temp_lag_7, prcp_lag_3 FROM report_series
