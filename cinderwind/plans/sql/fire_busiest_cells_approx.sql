SELECT lat_bucket, lon_bucket, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM detections
GROUP BY lat_bucket, lon_bucket
QUALIFY 500 * count_estimate >= n_total
