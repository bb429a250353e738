SELECT station, obs_day, mean_temp, max_temp, min_temp, prcp, source_id,
       CASE WHEN bool_and(is_message) OVER same_day THEN 'inserted' WHEN is_message THEN 'updated' ELSE 'kept' END AS outcome
FROM (
    SELECT r.*, record_id AS source_id, false AS is_message, raw.ingested_at AS clock
    FROM valid_reports r JOIN weather_observations raw USING (record_id)
    UNION ALL BY NAME
    SELECT m.*, message_id AS source_id, true AS is_message, raw.ingested_at AS clock
    FROM valid_weather_messages m JOIN decoded_weather raw USING (message_id)
)
WHERE obs_day IS NOT NULL
WINDOW same_day AS (PARTITION BY station, obs_day)
QUALIFY 1 = row_number() OVER (
    same_day ORDER BY if(isfinite(clock), clock, NULL) DESC NULLS LAST, is_message DESC, source_id DESC
)
