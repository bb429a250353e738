-- One typed record per fire message.
SELECT message_id,
       any_value(number) FILTER (field = 'latitude')::FLOAT AS latitude,
       any_value(number) FILTER (field = 'longitude')::FLOAT AS longitude,
       any_value(number) FILTER (field = 'brightness')::FLOAT AS brightness,
       any_value(number) FILTER (field = 'frp')::FLOAT AS frp,
       any_value(text) FILTER (field = 'confidence') AS confidence,
       any_value(text) FILTER (field = 'acq_date') AS acq_date,
       any_value(text) FILTER (field = 'acq_time') AS acq_time,
       any_value(text) FILTER (field = 'satellite') AS satellite,
       any_value(text) FILTER (field = 'instrument') AS instrument,
       any_value(text) FILTER (field = 'daynight') AS daynight,
       any_value(number) FILTER (field = 'ingested_at')::DOUBLE AS ingested_at,
       msg_time::TIMESTAMP AS kafka_timestamp
FROM message_texts LEFT JOIN message_members USING (feed, message_id, msg_time)
WHERE feed = 'fire'
GROUP BY message_id, msg_time
