SELECT acq_date, (row_number() OVER (PARTITION BY acq_date ORDER BY fire_intensity_score DESC, record_id))::INT AS place,
       record_id, latitude, longitude, brightness, frp, fire_intensity_score
FROM (
    SELECT *, brightness * frp AS fire_intensity_score
    FROM detections
    WHERE isfinite(fire_intensity_score)
    QUALIFY row_number() OVER (PARTITION BY acq_date, latitude, longitude ORDER BY fire_intensity_score DESC, record_id) = 1
)
QUALIFY place <= 10
