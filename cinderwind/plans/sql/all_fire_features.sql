SELECT * FROM featured_fire_messages
