-- The report loaded last for each station and day, without non-finite measurements.
SELECT station, obs_day, frshtt,
       CASE WHEN isfinite(mean_temp) THEN mean_temp END AS mean_temp,
       CASE WHEN isfinite(max_temp) THEN max_temp END AS max_temp,
       CASE WHEN isfinite(min_temp) THEN min_temp END AS min_temp,
       CASE WHEN isfinite(dewp) THEN dewp END AS dewp,
       CASE WHEN isfinite(prcp) THEN prcp END AS prcp,
       CASE WHEN isfinite(wdsp) THEN wdsp END AS wdsp,
       CASE WHEN isfinite(mxspd) THEN mxspd END AS mxspd
FROM valid_reports
WHERE obs_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, obs_day ORDER BY record_id DESC) = 1
