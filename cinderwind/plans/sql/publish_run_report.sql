WITH runs AS (
    SELECT feed, poll_id, polled_at::TIMESTAMP AS polled_at, file_id,
           CASE WHEN http_status < 400 AND response_body IS NOT NULL THEN 'api'
                WHEN file_id IS NOT NULL THEN 'file' ELSE 'none' END AS source,
           regexp_split_to_array(coalesce(if(source = 'api', response_body, csv_text), ''), '\r?\n') AS lines
    FROM (
        SELECT 'fire' AS feed, * FROM fire_polls LEFT JOIN fire_files ON fallback_file_id = file_id
        UNION ALL
        SELECT 'weather', * FROM weather_polls LEFT JOIN weather_files ON fallback_file_id = file_id
    )
)
SELECT feed, poll_id, polled_at, source, if(source = 'file', file_id, NULL) AS file_id,
       greatest(len([line FOR line IN lines IF line <> '']) - 1, 0) AS n_sent, greatest(n_sent - 10000, 0) AS n_beyond_cap
FROM runs
