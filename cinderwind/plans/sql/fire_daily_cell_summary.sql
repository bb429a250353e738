SELECT acq_date, lat_bucket, lon_bucket, count(*) AS n_detections, count(*) FILTER (daynight = 'N') AS n_night,
       count(*) FILTER (isfinite(brightness) AND brightness >= 350) AS n_high_brightness,
       count(*) FILTER (finite_frp >= 50) AS n_high_frp, count(DISTINCT satellite) AS n_satellites,
       sum(finite_frp) AS frp_sum, max(finite_frp) AS frp_max, avg(brightness) FILTER (isfinite(brightness)) AS brightness_avg
FROM detections
GROUP BY ALL
