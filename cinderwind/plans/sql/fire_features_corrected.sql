SELECT record_id,
       CASE WHEN hhmm // 100 < 24 AND hhmm % 100 < 60
            THEN acq_date + to_hours(hhmm // 100) + to_minutes(hhmm % 100) END AS event_timestamp,
       hour(event_timestamp)::INT AS event_hour,
       dayofweek(event_timestamp)::INT + 1 AS event_day_of_week,
       CASE WHEN confidence IN ('l', 'low') THEN 0 WHEN confidence IN ('n', 'nominal') THEN 1
            WHEN confidence IN ('h', 'high') THEN 2 ELSE -1 END AS confidence_numeric,
       try_cast(floor(latitude) AS INT) AS lat_bucket,
       try_cast(floor(longitude) AS INT) AS lon_bucket
FROM (
    SELECT *, CASE WHEN regexp_full_match(acq_time, '\d{1,4}(\.0)?') THEN acq_time::DOUBLE::INT END AS hhmm
    FROM valid_fires
)
