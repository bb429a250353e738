SELECT message_id, acq_date, year, month, day, latitude, longitude, brightness, frp
FROM valid_fire_messages
WHERE acq_date BETWEEN '2024-12-15' AND '2025-01-05'
