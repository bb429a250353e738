WITH chosen AS (
    SELECT record_id, station, obs_day,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude::DOUBLE - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude::DOUBLE - a.longitude) / 2) ** 2
           ))) AS distance_km,
           max_temp, dewp, wdsp, prcp
    FROM detections a
    JOIN located_stations b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
    JOIN station_days USING (station)
    WHERE distance_km <= 50 AND acq_date - obs_day BETWEEN 0 AND 3
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY obs_day DESC, distance_km, station) = 1
)
SELECT record_id, acq_date, chosen.* EXCLUDE (record_id)
FROM detections LEFT JOIN chosen USING (record_id)
