SELECT f.message_id, acq_date, lat_bucket, lon_bucket, frp,
       count(DISTINCT station)::INT AS n_stations, min(station) AS station
FROM live_detections f
JOIN located_stations USING (lat_bucket, lon_bucket)
JOIN valid_weather_messages USING (station)
WHERE obs_day = acq_date AND (isfinite(max_temp) AND max_temp >= 35 OR isfinite(mxspd) AND mxspd >= 40)
GROUP BY ALL
