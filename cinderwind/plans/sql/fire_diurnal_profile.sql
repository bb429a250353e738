SELECT *, n_detections / sum(n_detections) OVER (PARTITION BY satellite) AS share
FROM (
    SELECT satellite, (floor((minute_of_day + 4 * longitude::DOUBLE) / 60)::INT + 24) % 24 AS solar_hour,
           count(*) AS n_detections, count(*) FILTER (daynight = 'N') AS n_night, avg(finite_frp) AS frp_avg
    FROM detections
    GROUP BY ALL
)
