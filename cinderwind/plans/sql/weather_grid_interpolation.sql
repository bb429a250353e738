WITH grid AS (
    SELECT (point // 360 - 90)::INT AS grid_row, (point % 360 - 180)::INT AS grid_col,
           grid_row + 0.5::DOUBLE AS latitude, grid_col + 0.5::DOUBLE AS longitude
    FROM range(64800) AS points(point)
), reach AS (
    SELECT station, grid_row, grid_col,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude::DOUBLE - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude::DOUBLE - a.longitude) / 2) ** 2
           ))) AS km
    FROM grid a JOIN located_stations b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE km <= 100
)
SELECT obs_day, grid_row, grid_col, count(*)::INT AS n_stations, min(km) AS nearest_km,
       sum(mean_temp / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS grid_temp
FROM station_days JOIN reach USING (station)
WHERE mean_temp IS NOT NULL
GROUP BY ALL
