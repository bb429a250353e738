WITH features AS (
    SELECT is_live, brightness::DOUBLE AS brightness, latitude, longitude, is_night, month, year, event_hour,
           coalesce(list_position(['l', 'n', 'h'], confidence), 0) - 1 AS confidence_numeric
    FROM (
        SELECT *, false AS is_live FROM featured_fires WHERE isfinite(frp)
        UNION ALL BY NAME
        SELECT *, true AS is_live FROM featured_fire_messages
    )
), entries AS (
    SELECT is_live, feature, if(isfinite(raw), raw, NULL) AS value
    FROM features UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (brightness, confidence_numeric, latitude, longitude, is_night, month, year, event_hour)
    )
), scales AS (
    SELECT feature, avg(value) FILTER (NOT is_live) AS training_mean, avg(value) FILTER (is_live) AS live_mean,
           coalesce(nullif(stddev_pop(value) FILTER (NOT is_live), 0), 1) AS spread
    FROM entries
    GROUP BY feature
), bins AS (
    SELECT feature, count(*) FILTER (NOT is_live) + 0.5 AS n_training, count(*) FILTER (is_live) + 0.5 AS n_live
    FROM entries JOIN scales USING (feature)
    GROUP BY feature, value IS NULL, greatest(-5, least(5, floor(2 * (value - coalesce(training_mean, 0)) / spread + 0.5)))
), shares AS (
    SELECT feature, n_training / sum(n_training) OVER own AS expected, n_live / sum(n_live) OVER own AS seen
    FROM bins
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, training_mean, live_mean, sum((seen - expected) * ln(seen / expected)) AS stability_index,
       feature IN ('month', 'year') AS is_calendar, stability_index > 0.25 AND NOT is_calendar AS has_drifted
FROM shares JOIN scales USING (feature)
GROUP BY feature, training_mean, live_mean
