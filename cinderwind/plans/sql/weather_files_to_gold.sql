SELECT id AS file_id, record_no, station,
       CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND obs_date >= '0001'
            THEN try_cast(obs_date AS TIMESTAMP) END AS date_ts,
       CASE WHEN month(date_ts) IN (12, 1, 2) THEN 'winter' WHEN month(date_ts) IN (3, 4, 5) THEN 'spring'
            WHEN month(date_ts) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       max_temp - min_temp AS temp_range,
       slp - stp AS pressure_delta,
       CASE WHEN wdsp > 0 THEN gust::DOUBLE / wdsp END AS wind_gust_ratio,
       coalesce(max_temp >= 35, false)::INT AS is_heatwave,
       coalesce(prcp >= 20, false)::INT AS is_heavy_rain,
       coalesce(mxspd >= 40, false)::INT AS is_high_wind
FROM weather_csv_records
WHERE origin = 'weather files' AND station IS NOT NULL
