-- Each valid report with its lag and rolling features. A frame's values are listed, so NaN can pass through.
SELECT * EXCLUDE (frame),
       list_avg(frame) AS rolling_avg_temp_7,
       CASE WHEN list_count(frame) < 2 THEN NULL
            WHEN isfinite(list_sum(frame)) THEN list_stddev_samp(frame) ELSE 'NaN'::DOUBLE END AS rolling_std_temp_7
FROM (
    SELECT *, lag(mean_temp, 1) OVER series AS temp_lag_1, lag(mean_temp, 7) OVER series AS temp_lag_7,
           lag(prcp, 3) OVER series AS prcp_lag_3,
           list(mean_temp::DOUBLE) OVER (series ROWS 7 PRECEDING) AS frame
    FROM featured_reports
    WINDOW series AS (PARTITION BY station ORDER BY date_ts NULLS FIRST, record_id)
)
