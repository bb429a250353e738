WITH both_sources AS (
    SELECT true AS is_api, station, obs_day, max_temp AS TMAX, min_temp AS TMIN, prcp AS PRCP, wdsp AS AWND FROM api_days
    UNION ALL
    SELECT false, station, obs_day, max_temp, min_temp, prcp, wdsp FROM station_days
), days AS (
    SELECT station, obs_day, datatype,
           max(reading::DOUBLE) FILTER (is_api) AS api, max(reading::DOUBLE) FILTER (NOT is_api) AS archive
    FROM both_sources UNPIVOT (reading FOR datatype IN (TMAX, TMIN, PRCP, AWND))
    GROUP BY ALL
)
SELECT station, date_trunc('month', obs_day)::DATE AS month_start, datatype, count(api - archive) AS n_both,
       count(*) FILTER (archive IS NULL) AS n_api_only, count(*) FILTER (api IS NULL) AS n_archive_only,
       count(*) FILTER (abs(api - archive) > 0.25) AS n_conflicts,
       avg(api - archive) AS bias, sqrt(avg((api - archive) ^ 2)) AS rmse
FROM days
GROUP BY ALL
