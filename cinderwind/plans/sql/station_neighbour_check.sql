WITH neighbours AS (
    SELECT a.station, b.station AS neighbour,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude::DOUBLE - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude::DOUBLE - a.longitude) / 2) ** 2
           ))) AS km
    FROM located_stations a JOIN located_stations b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE a.station <> b.station AND km <= 100
    QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY km, b.station) <= 5
)
SELECT own.station, own.obs_day, own.mean_temp, count(other.mean_temp)::INT AS n_neighbours,
       median(other.mean_temp::DOUBLE) AS neighbour_median, own.mean_temp - neighbour_median AS difference,
       n_neighbours >= 2 AND abs(difference) > 10 AS is_suspect
FROM station_days own
JOIN located_stations USING (station)
LEFT JOIN neighbours USING (station)
LEFT JOIN station_days other ON other.station = neighbour AND other.obs_day = own.obs_day
WHERE own.mean_temp IS NOT NULL
GROUP BY own.station, own.obs_day, own.mean_temp
