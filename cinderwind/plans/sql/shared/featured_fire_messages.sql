-- The valid fire messages with their features.
SELECT *, acq_date AS base_date,
       CASE WHEN isfinite(try_cast(acq_time AS DOUBLE)) THEN floor(acq_time::DOUBLE % 24)::BIGINT END AS clean_hour,
       acq_date + to_hours(clean_hour) AS event_timestamp,
       hour(event_timestamp)::INT AS event_hour,
       month(event_timestamp)::INT AS event_month,
       dayofweek(event_timestamp)::INT + 1 AS event_day_of_week,
       coalesce(daynight = 'N', false)::INT AS is_night,
       brightness * frp AS fire_intensity_score,
       coalesce(brightness >= 350, false)::INT AS high_brightness,
       coalesce(frp >= 50, false)::INT AS high_frp,
       CASE confidence WHEN 'low' THEN 0 WHEN 'nominal' THEN 1 WHEN 'high' THEN 2 ELSE -1 END AS confidence_numeric,
       try_cast(trunc(latitude) AS INT) AS lat_bucket,
       try_cast(trunc(longitude) AS INT) AS lon_bucket
FROM valid_fire_messages
