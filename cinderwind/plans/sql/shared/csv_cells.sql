-- Every cell of every CSV file and API response. Record 0 is the header.
SELECT origin, id, record_no, position,
       CASE WHEN quoted AND raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell,
       trim(cell, E' \t\r\n\f') AS stripped
FROM (
    SELECT origin, id, quoted, record_no, unnest(cells) AS raw, generate_subscripts(cells, 1)::INT - 1 AS position
    FROM (
        SELECT *, CASE WHEN quoted THEN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)
                       ELSE string_split(line, ',') END AS cells
        FROM (
            SELECT origin, id, origin LIKE '%files' AS quoted,
                   unnest(lines) AS line, generate_subscripts(lines, 1)::INT - 1 AS record_no
            FROM (
                SELECT origin, id, [line FOR line IN regexp_split_to_array(text, '\r?\n') IF line <> ''] AS lines
                FROM (
                    SELECT 'fire files' AS origin, file_id AS id, csv_text AS text FROM fire_files
                    UNION ALL SELECT 'weather files', file_id, csv_text FROM weather_files
                    UNION ALL SELECT 'fire polls', poll_id, response_body FROM fire_polls
                    UNION ALL SELECT 'weather polls', poll_id, response_body FROM weather_polls
                )
            )
        )
    )
)
