SELECT coalesce(season, 'all') AS season, count(*) AS n_cases, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM (
    SELECT earlier.max_temp::DOUBLE - later.max_temp AS error,
           CASE WHEN month(later.obs_day) IN (12, 1, 2) THEN 'winter' WHEN month(later.obs_day) IN (3, 4, 5) THEN 'spring'
                WHEN month(later.obs_day) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
    FROM station_days later
    JOIN station_days earlier ON earlier.station = later.station AND earlier.obs_day = later.obs_day - 1
)
WHERE error IS NOT NULL
GROUP BY ROLLUP (season)
