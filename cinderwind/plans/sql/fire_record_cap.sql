SELECT record_id, (row_number() OVER (ORDER BY record_id))::INT AS send_no,
       greatest(count(*) OVER () - 10000, 0) AS n_left_out, * EXCLUDE (record_id, ingested_at)
FROM fire_detections
QUALIFY send_no <= 10000
