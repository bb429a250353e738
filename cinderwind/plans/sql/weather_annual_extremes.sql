WITH days AS (
    SELECT *, year(obs_day)::INT AS year,
           CASE WHEN count(prcp) OVER five = 5 THEN sum(prcp) OVER five END AS prcp_5d,
           obs_day - (row_number() OVER (PARTITION BY station, year(obs_day), prcp >= 1 ORDER BY obs_day))::INT AS run
    FROM station_days
    WINDOW five AS (PARTITION BY station, year(obs_day) ORDER BY obs_day RANGE INTERVAL 4 DAYS PRECEDING)
)
SELECT station, year, count(*)::INT AS n_days, max(max_temp) AS hottest_temp,
       first(obs_day ORDER BY max_temp DESC, obs_day) FILTER (max_temp IS NOT NULL) AS hottest_day,
       count(*) FILTER (min_temp < 0)::INT AS frost_days, max(prcp_5d) AS max_5day_prcp,
       coalesce(max(run_days) FILTER (prcp < 1), 0)::INT AS longest_dry_spell,
       coalesce(max(run_days) FILTER (prcp >= 1), 0)::INT AS longest_wet_spell
FROM (SELECT *, count(*) OVER (PARTITION BY station, year, prcp >= 1, run) AS run_days FROM days)
GROUP BY station, year
