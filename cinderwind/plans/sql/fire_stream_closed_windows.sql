WITH booked AS (
    SELECT lat_bucket, lon_bucket, kafka_timestamp::DATE - acq_date BETWEEN 0 AND 2 AS is_timely,
           if(is_timely, acq_date, kafka_timestamp::DATE) AS day, if(is_timely, finite_frp, NULL) AS power
    FROM live_detections
)
SELECT day AS acq_date, lat_bucket, lon_bucket, count(*) FILTER (is_timely) AS n_detections,
       count(*) FILTER (power >= 50) AS n_high_frp, sum(power) AS frp_sum, max(power) AS frp_max,
       count(*) FILTER (NOT is_timely) AS n_dropped
FROM booked
WHERE day + 2 < (SELECT max(day) FROM booked)
GROUP BY ALL
