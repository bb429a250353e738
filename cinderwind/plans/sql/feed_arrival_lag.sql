WITH lags AS (
    SELECT feed, kafka_timestamp::DATE AS arrival_day,
           CASE WHEN regexp_full_match(text[:10], '\d{4}-\d\d-\d\d') AND text >= '0001'
                THEN (arrival_day - try_cast(text[:10] AS DATE))::INT END AS lag
    FROM (
        SELECT 'fire' AS feed, kafka_timestamp, acq_date AS text FROM decoded_fire
        UNION ALL SELECT 'weather', kafka_timestamp, obs_date FROM decoded_weather
    )
)
SELECT feed, arrival_day, count(*) AS n_messages, count(lag) AS n_dated, count(DISTINCT lag) AS n_event_dates,
       count(*) FILTER (lag > 2) AS n_late,
       list(lag ORDER BY lag NULLS LAST)[(50 * count(lag) + 99) // 100] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY feed, arrival_day
