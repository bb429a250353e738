SELECT year, field, count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
       count(finite) AS n_finite, count(DISTINCT finite) AS n_distinct, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_samp(finite) AS std_value
FROM (
    SELECT field, value, if(isfinite(value), value, NULL) AS finite,
           CASE WHEN regexp_full_match(obs_date[:10], '\d{4}-\d\d-\d\d') AND obs_date >= '0001'
                THEN year(try_cast(obs_date[:10] AS DATE))::INT END AS year
    FROM weather_observations UNPIVOT INCLUDE NULLS (
        value FOR field IN (dewp, gust, max_temp, min_temp, mxspd, prcp, slp, sndp, stp, mean_temp, visib, wdsp)
    )
)
GROUP BY year, field
