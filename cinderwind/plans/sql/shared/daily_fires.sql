-- Detections per cell and date.
SELECT lat_bucket, lon_bucket, acq_date, count(*) AS n_detections FROM detections GROUP BY ALL
