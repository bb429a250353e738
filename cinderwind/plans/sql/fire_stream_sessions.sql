SELECT lat_bucket, lon_bucket, min(acq_date) AS start_date, max(acq_date) AS end_date,
       count(*) AS n_detections, max(finite_frp) AS frp_max
FROM (
    SELECT *, count(*) FILTER (step > 2) OVER (PARTITION BY lat_bucket, lon_bucket ORDER BY acq_date) AS episode
    FROM (
        SELECT *, acq_date - lag(acq_date) OVER (PARTITION BY lat_bucket, lon_bucket ORDER BY acq_date) AS step
        FROM live_detections
    )
)
GROUP BY lat_bucket, lon_bucket, episode
