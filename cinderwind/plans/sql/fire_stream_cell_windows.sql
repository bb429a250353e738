SELECT window_start, window_start + 6 AS window_end, lat_bucket, lon_bucket, count(*) AS n_detections,
       count(*) FILTER (finite_frp >= 50) AS n_high_frp, sum(finite_frp) AS frp_sum, max(finite_frp) AS frp_max
FROM (SELECT *, acq_date - unnest(range(7))::INT AS window_start FROM live_detections)
GROUP BY ALL
