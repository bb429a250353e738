WITH placed AS (
    SELECT station, obs_day, mean_temp, dayofyear(make_date(2024, month(obs_day), day(obs_day))) AS position
    FROM station_days
    WHERE mean_temp IS NOT NULL
)
SELECT d.station, d.obs_day, d.mean_temp, count(*)::INT AS n_peers, avg(peer.mean_temp) AS normal_temp,
       stddev_samp(peer.mean_temp) AS normal_std, d.mean_temp - normal_temp AS anomaly,
       CASE WHEN min(peer.mean_temp) < max(peer.mean_temp) THEN anomaly / normal_std END AS z_score
FROM placed d JOIN placed peer ON peer.station = d.station AND abs(d.position - peer.position) NOT BETWEEN 8 AND 358
GROUP BY d.station, d.obs_day, d.mean_temp
