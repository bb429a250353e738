SELECT station, year(obs_day)::INT AS year, month(obs_day)::INT AS month, count(*)::INT AS n_days,
       avg(mean_temp) AS temp_avg, max(max_temp) AS temp_max, min(min_temp) AS temp_min, sum(prcp) AS prcp_sum,
       count(*) FILTER (max_temp >= 35)::INT AS heat_days,
       count(*) FILTER (prcp >= 20)::INT AS heavy_rain_days,
       count(*) FILTER (mxspd >= 40)::INT AS high_wind_days,
       count(*) FILTER (regexp_full_match(frshtt, '1[01]{5}'))::INT AS fog_days,
       count(*) FILTER (regexp_full_match(frshtt, '[01]{2}1[01]{3}'))::INT AS snow_days,
       count(*) FILTER (regexp_full_match(frshtt, '[01]{4}1[01]'))::INT AS thunder_days
FROM station_days
GROUP BY ALL
