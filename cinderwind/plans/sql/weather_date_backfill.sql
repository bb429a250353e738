SELECT record_id, station, obs_date, moment AS date_ts, year(moment)::INT AS year, month(moment)::INT AS month,
       CASE WHEN month(moment) IN (12, 1, 2) THEN 'winter' WHEN month(moment) IN (3, 4, 5) THEN 'spring'
            WHEN month(moment) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       moment IS NOT NULL AND length(obs_date) = 10 AS repaired
FROM (SELECT *, if(length(obs_date) = 10, obs_day::TIMESTAMP, date_ts) AS moment FROM valid_reports)
