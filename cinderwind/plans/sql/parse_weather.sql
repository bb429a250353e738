SELECT * EXCLUDE (obs_day) FROM valid_weather_messages
