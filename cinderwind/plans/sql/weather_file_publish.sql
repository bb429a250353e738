SELECT file_id, record_no, station AS msg_key, r.* EXCLUDE (origin, id, record_no), epoch_us(received_at) / 1e6 AS ingested_at
FROM weather_csv_records r JOIN weather_files ON origin = 'weather files' AND id = file_id
