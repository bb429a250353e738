SELECT record_id, obs_date,
       CASE WHEN length(obs_date) > 10 THEN parsed END AS date_ts, parsed AS lenient_date_ts
FROM (
    SELECT *, CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    AND obs_date >= '0001' THEN try_cast(obs_date AS TIMESTAMP) END AS parsed
    FROM weather_observations
)
