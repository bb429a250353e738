SELECT station, len(maxima)::INT AS n_days, threshold AS heat_threshold,
       len([value FOR value IN maxima IF value > threshold])::INT AS local_hot_days,
       len([value FOR value IN maxima IF value >= 35])::INT AS fixed_hot_days
FROM (
    SELECT station, list(max_temp ORDER BY max_temp) AS maxima, maxima[(9 * count(*) + 9) // 10] AS threshold
    FROM station_days
    WHERE max_temp IS NOT NULL
    GROUP BY station
)
