SELECT record_id, rule, station, obs_date
FROM (
    SELECT record_id, station, obs_date,
           station IS NULL AS no_station,
           station IS NOT NULL AND station NOT IN (SELECT station FROM stations) AS unknown_station,
           NOT regexp_full_match(obs_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               OR obs_date < '0001' OR try_cast(obs_date AS TIMESTAMP) IS NULL AS bad_date,
           list_bool_or([NOT isfinite(value) FOR value IN
               [dewp, gust, max_temp, min_temp, mxspd, prcp, slp, sndp, stp, mean_temp, visib, wdsp]]) AS not_finite,
           isfinite(min_temp) AND isfinite(max_temp) AND min_temp > max_temp AS min_above_max,
           isfinite(mean_temp) AND (isfinite(min_temp) AND mean_temp < min_temp OR isfinite(max_temp) AND mean_temp > max_temp)
               AS mean_outside_range,
           list_bool_or([isfinite(value) AND value < 0 FOR value IN [prcp, sndp, visib, wdsp, mxspd, gust]])
               AS negative_amount
    FROM weather_observations
) UNPIVOT (is_broken FOR rule IN (
    no_station, unknown_station, bad_date, not_finite, min_above_max, mean_outside_range, negative_amount
))
WHERE is_broken
