-- Both topics with their payload as text, and as JSON if it is a well-formed object.
SELECT *, CASE WHEN json_valid(value_text) THEN CASE WHEN json_type(value_text) = 'OBJECT' THEN value_text END END AS payload
FROM (
    SELECT *, try(decode(msg_value)) AS value_text
    FROM (SELECT 'fire' AS feed, * FROM fire_messages UNION ALL SELECT 'weather', * FROM weather_messages)
)
