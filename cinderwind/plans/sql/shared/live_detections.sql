-- The valid fire messages that lie on the globe.
SELECT message_id, kafka_timestamp, acq_date::DATE AS acq_date, frp, CASE WHEN isfinite(frp) THEN frp END AS finite_frp,
       trunc(latitude)::INT AS lat_bucket, trunc(longitude)::INT AS lon_bucket
FROM valid_fire_messages
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
