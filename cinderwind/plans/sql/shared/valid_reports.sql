-- The archived weather reports that pass validation.
SELECT * REPLACE (
    CASE WHEN ingested_at > -62135596801 AND ingested_at < 253402300800
         THEN make_timestamp(trunc(ingested_at)::BIGINT * 1000000) END AS ingested_at
),
    CASE WHEN regexp_full_match(obs_date[:10], '\d{4}-\d\d-\d\d') AND obs_date >= '0001'
         THEN try_cast(obs_date[:10] AS DATE) END AS obs_day,
    CASE WHEN regexp_full_match(obs_date[11:], 'T([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN obs_day + obs_date[12:]::TIME END AS date_ts,
    year(date_ts)::INT AS year, month(date_ts)::INT AS month
FROM weather_observations
WHERE station IS NOT NULL
