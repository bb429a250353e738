SELECT station, min(obs_day) AS start_day, max(obs_day) AS end_day, count(*)::INT AS n_days, max(max_temp) AS peak_temp,
       first(obs_day ORDER BY max_temp DESC, obs_day) AS peak_day, sum(max_temp::DOUBLE - 35) AS excess_sum
FROM (
    SELECT *, obs_day - (row_number() OVER (PARTITION BY station ORDER BY obs_day))::INT AS run
    FROM station_days
    WHERE max_temp >= 35
)
GROUP BY station, run
HAVING n_days >= 3
