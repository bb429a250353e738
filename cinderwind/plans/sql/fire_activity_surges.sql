SELECT d.*, coalesce(sum(b.n_detections), 0)::BIGINT AS n_before, count(b.acq_date)::INT AS active_days_before,
       30 * d.n_detections / nullif(n_before, 0) AS surge_ratio
FROM daily_fires d
LEFT JOIN daily_fires b
  ON b.lat_bucket = d.lat_bucket AND b.lon_bucket = d.lon_bucket AND d.acq_date - b.acq_date BETWEEN 1 AND 30
GROUP BY d.lat_bucket, d.lon_bucket, d.acq_date, d.n_detections
HAVING d.n_detections >= 10 AND 6 * d.n_detections > n_before
