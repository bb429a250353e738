WITH known AS (
    SELECT station, obs_day, mean_temp::DOUBLE AS value FROM station_days WHERE mean_temp IS NOT NULL
), calendar AS (
    SELECT station, unnest(generate_series(min(obs_day), max(obs_day), INTERVAL 1 DAY))::DATE AS obs_day
    FROM known
    GROUP BY station
)
SELECT c.station, c.obs_day,
       CASE WHEN a.obs_day = b.obs_day THEN a.value
            WHEN b.obs_day - a.obs_day <= 8
            THEN a.value + (b.value - a.value) * (c.obs_day - a.obs_day) / (b.obs_day - a.obs_day) END AS filled_temp,
       CASE WHEN a.obs_day = b.obs_day THEN 'observed' WHEN filled_temp IS NULL THEN 'missing' ELSE 'interpolated' END AS origin
FROM calendar c
ASOF JOIN known a ON c.station = a.station AND c.obs_day >= a.obs_day
ASOF JOIN known b ON c.station = b.station AND c.obs_day <= b.obs_day
