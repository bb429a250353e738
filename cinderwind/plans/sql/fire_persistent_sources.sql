SELECT pixel_row, pixel_col, count(DISTINCT (year, month)) AS n_months, count(DISTINCT acq_date) AS n_days,
       count(*) AS n_detections, min(acq_date) AS first_date, max(acq_date) AS last_date,
       count(*) FILTER (daynight = 'N') / count(*) AS night_share, median(finite_frp::DOUBLE) AS frp_median
FROM detections
GROUP BY ALL
HAVING n_months >= 12
