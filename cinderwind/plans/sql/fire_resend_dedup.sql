SELECT *, count(*) OVER copies AS n_copies, max(record_id) OVER copies AS last_record_id
FROM fire_detections
WINDOW copies AS (
    PARTITION BY latitude, longitude, brightness, frp, confidence, acq_date, acq_time, satellite, instrument, daynight
)
QUALIFY row_number() OVER (copies ORDER BY if(isnan(ingested_at), NULL, ingested_at) NULLS LAST, record_id) = 1
