SELECT * FROM valid_fire_messages
