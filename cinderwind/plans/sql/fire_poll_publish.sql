SELECT poll_id, record_no, source, acq_date AS msg_key, r.* EXCLUDE (origin, id, record_no),
       epoch_us(polled_at) / 1e6 AS ingested_at
FROM (
    SELECT *, CASE WHEN http_status < 400 AND response_body IS NOT NULL THEN 'api' ELSE 'file' END AS source
    FROM fire_polls
)
JOIN fire_csv_records r
  ON origin = if(source = 'api', 'fire polls', 'fire files') AND id = if(source = 'api', poll_id, fallback_file_id)
