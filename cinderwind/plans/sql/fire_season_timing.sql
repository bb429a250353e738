SELECT lat_bucket, lon_bucket, year, total::BIGINT AS n_detections,
       min(acq_date) FILTER (10 * so_far >= total) AS start_date,
       min(acq_date) FILTER (2 * so_far >= total) AS mid_date,
       min(acq_date) FILTER (10 * so_far >= 9 * total) AS end_date,
       (end_date - start_date + 1)::INT AS season_days,
       first(acq_date ORDER BY daily DESC, acq_date) AS peak_date
FROM (
    SELECT lat_bucket, lon_bucket, acq_date, year(acq_date)::INT AS year, n_detections AS daily,
           sum(daily) OVER (season ORDER BY acq_date) AS so_far, sum(daily) OVER season AS total
    FROM daily_fires
    WINDOW season AS (PARTITION BY lat_bucket, lon_bucket, year(acq_date))
)
GROUP BY lat_bucket, lon_bucket, year, total
