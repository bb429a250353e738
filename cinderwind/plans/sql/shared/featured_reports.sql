-- The valid archived weather reports with their features.
SELECT * EXCLUDE (obs_day),
       day(date_ts)::INT AS day,
       dayofweek(date_ts)::INT + 1 AS day_of_week,
       weekofyear(date_ts)::INT AS week_of_year,
       quarter(date_ts)::INT AS quarter,
       CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
            WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       max_temp - min_temp AS temp_range,
       slp - stp AS pressure_delta,
       CASE WHEN wdsp > 0 THEN gust::DOUBLE / wdsp END AS wind_gust_ratio,
       coalesce(max_temp >= 35, false)::INT AS is_heatwave,
       coalesce(prcp >= 20, false)::INT AS is_heavy_rain,
       coalesce(mxspd >= 40, false)::INT AS is_high_wind
FROM valid_reports
