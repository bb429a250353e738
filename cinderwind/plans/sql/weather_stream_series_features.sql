SELECT message_id, station, date_ts,
       lag(temperature, 1) OVER series AS temp_lag_1, lag(temperature, 7) OVER series AS temp_lag_7,
       lag(rain, 3) OVER series AS prcp_lag_3,
       avg(temperature) OVER (series ROWS 7 PRECEDING) AS rolling_avg_temp_7,
       stddev_samp(temperature) OVER (series ROWS 7 PRECEDING) AS rolling_std_temp_7
FROM (
    SELECT *, if(isfinite(mean_temp), mean_temp, NULL) AS temperature, if(isfinite(prcp), prcp, NULL) AS rain
    FROM valid_weather_messages
    WHERE date_ts IS NOT NULL
)
WINDOW series AS (PARTITION BY station ORDER BY date_ts, message_id)
