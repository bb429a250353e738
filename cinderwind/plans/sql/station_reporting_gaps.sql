WITH silent AS (
    SELECT station, unnest(generate_series(min(obs_day), max(max(obs_day)) OVER (), INTERVAL 1 DAY))::DATE AS day
    FROM station_days
    GROUP BY station
    EXCEPT
    SELECT station, obs_day FROM station_days
)
SELECT station, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days,
       max(day) = (SELECT max(obs_day) FROM station_days) AS is_open
FROM (SELECT *, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INT AS run FROM silent)
GROUP BY station, run
