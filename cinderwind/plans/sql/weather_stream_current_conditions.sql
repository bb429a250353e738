SELECT station, message_id, date_ts, mean_temp, max_temp, min_temp, prcp, mxspd,
       count(*) OVER (PARTITION BY station) AS n_reports
FROM valid_weather_messages
WHERE date_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station ORDER BY date_ts DESC, message_id DESC) = 1
