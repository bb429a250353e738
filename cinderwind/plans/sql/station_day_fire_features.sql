SELECT station, obs_day,
       avg(max_temp) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS max_temp_avg_7d,
       sum(prcp) OVER (series RANGE INTERVAL 29 DAYS PRECEDING) AS prcp_sum_30d,
       (obs_day - max(if(prcp >= 1, obs_day, NULL)) OVER series)::INT AS days_since_rain,
       fires_7d, fires_next_day
FROM (
    SELECT station, obs_day, max_temp, prcp,
           coalesce(sum(n_detections) FILTER (obs_day - acq_date BETWEEN 0 AND 6), 0)::BIGINT AS fires_7d,
           coalesce(sum(n_detections) FILTER (acq_date = obs_day + 1), 0)::BIGINT AS fires_next_day
    FROM station_days
    JOIN located_stations USING (station)
    LEFT JOIN daily_fires USING (lat_bucket, lon_bucket)
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY station ORDER BY obs_day)
