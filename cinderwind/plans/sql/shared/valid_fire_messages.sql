-- The fire messages that pass validation.
SELECT * REPLACE (
    acq_date::TIMESTAMP AS acq_date,
    CASE WHEN ingested_at > -62135596801 AND ingested_at < 253402300800
         THEN make_timestamp(trunc(ingested_at)::BIGINT * 1000000) END AS ingested_at
), year(acq_date)::INT AS year, month(acq_date)::INT AS month, day(acq_date)::INT AS day
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(acq_date, '\d{4}-\d\d-\d\d') AND acq_date >= '0001' THEN try_cast(acq_date AS DATE) END
        AS acq_date
    )
    FROM decoded_fire
)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND acq_date IS NOT NULL
