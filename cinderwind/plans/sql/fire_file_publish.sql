SELECT file_id, record_no, acq_date AS msg_key, r.* EXCLUDE (origin, id, record_no), epoch_us(received_at) / 1e6 AS ingested_at
FROM fire_csv_records r JOIN fire_files ON origin = 'fire files' AND id = file_id
