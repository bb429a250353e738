SELECT feed, message_id,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty_value'
            WHEN payload IS NULL THEN 'bad_json'
            WHEN feed = 'weather' THEN 'no_station'
            WHEN message_id IN (SELECT message_id FROM decoded_fire WHERE latitude IS NULL OR longitude IS NULL)
            THEN 'no_coordinates'
            ELSE 'bad_date' END AS reason,
       value_text, msg_time::TIMESTAMP AS msg_time
FROM message_texts
ANTI JOIN (
    SELECT 'fire' AS feed, message_id FROM valid_fire_messages
    UNION ALL SELECT 'weather', message_id FROM valid_weather_messages
) USING (feed, message_id)
