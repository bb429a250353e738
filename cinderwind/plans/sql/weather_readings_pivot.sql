SELECT * FROM api_days
