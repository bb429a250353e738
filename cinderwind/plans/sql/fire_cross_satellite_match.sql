WITH timed AS (
    SELECT *, (acq_date - DATE '1970-01-01') * 1440 + minute_of_day AS moment
    FROM detections
    WHERE satellite IS NOT NULL AND minute_of_day IS NOT NULL
), matches AS (
    SELECT a.record_id, b.record_id AS other, abs(a.moment - b.moment)::INT AS minutes,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude::DOUBLE - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude::DOUBLE - a.longitude) / 2) ** 2
           ))) AS km
    FROM timed a JOIN timed b ON b.moment BETWEEN a.moment - 60 AND a.moment + 60
    WHERE a.satellite <> b.satellite AND abs(a.latitude - b.latitude) < 0.01 AND km <= 1
)
SELECT record_id, count(other) AS n_matches, first(other ORDER BY minutes, other) AS match_record_id,
       min(minutes) AS minutes_apart, first(km ORDER BY minutes, other) AS distance_km
FROM timed LEFT JOIN matches USING (record_id)
GROUP BY record_id
