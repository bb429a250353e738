WITH distances AS (
    SELECT record_id, b.station,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude::DOUBLE - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude::DOUBLE - a.longitude) / 2) ** 2
           ))) AS km
    FROM detections a JOIN located_stations b ON true
)
SELECT record_id, nearest.station, nearest.km AS distance_km
FROM detections
LEFT JOIN (SELECT record_id, min({'km': km, 'station': station}) AS nearest FROM distances GROUP BY ALL) USING (record_id)
