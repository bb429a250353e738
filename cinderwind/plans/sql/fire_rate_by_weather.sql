SELECT *, n_fire_days / n_days AS fire_rate,
       fire_rate / nullif(sum(n_fire_days) OVER () / sum(n_days) OVER (), 0) AS relative_risk
FROM (
    SELECT coalesce(max_temp >= 35, false)::INT AS is_heatwave,
           coalesce(prcp >= 20, false)::INT AS is_heavy_rain,
           coalesce(mxspd >= 40, false)::INT AS is_high_wind,
           count(*) AS n_days, count(f.acq_date) AS n_fire_days, coalesce(sum(f.n_detections), 0)::BIGINT AS n_detections
    FROM station_days
    JOIN located_stations s USING (station)
    LEFT JOIN daily_fires f ON f.lat_bucket = s.lat_bucket AND f.lon_bucket = s.lon_bucket AND f.acq_date = obs_day
    GROUP BY ALL
)
