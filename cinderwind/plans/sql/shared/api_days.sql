-- The usable reading fetched last for each station, day and datatype.
SELECT station, obs_day,
       first(reading ORDER BY fetched_at DESC, reading DESC) FILTER (datatype = 'TMAX') AS max_temp,
       first(reading ORDER BY fetched_at DESC, reading DESC) FILTER (datatype = 'TMIN') AS min_temp,
       first(reading ORDER BY fetched_at DESC, reading DESC) FILTER (datatype = 'PRCP') AS prcp,
       first(reading ORDER BY fetched_at DESC, reading DESC) FILTER (datatype = 'AWND') AS wdsp,
       max(fetched_at)::TIMESTAMP AS last_fetched_at
FROM (
    SELECT *, CASE WHEN regexp_full_match(obs_date[:10], '\d{4}-\d\d-\d\d') AND obs_date >= '0001'
                   THEN try_cast(obs_date[:10] AS DATE) END AS obs_day
    FROM weather_readings
)
WHERE station IS NOT NULL AND obs_day IS NOT NULL AND datatype IN ('TMAX', 'TMIN', 'PRCP', 'AWND')
  AND isfinite(reading) AND coalesce(split_part(attr_flags, ',', 2), '') = ''
GROUP BY station, obs_day
