SELECT feed, year, month, day, count(*) AS n_rows, count(*) FILTER (is_flagged) AS n_flagged,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM (
    SELECT 'fire' AS feed, year, month, day, message_id, frp >= 50 AS is_flagged FROM valid_fire_messages
    UNION ALL
    SELECT 'weather', year, month, NULL, message_id, max_temp >= 35 FROM valid_weather_messages
)
GROUP BY ALL
