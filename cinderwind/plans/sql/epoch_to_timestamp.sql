SELECT
    record_id,
    CASE WHEN ingested_at > -62135596801 AND ingested_at < 253402300800
         THEN make_timestamp(trunc(ingested_at)::BIGINT * 1000000) END AS ingested_at
FROM fire_detections
