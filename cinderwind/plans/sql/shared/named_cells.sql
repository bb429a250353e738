-- The cells of records with the name that their header gives them, if any, and their cleaned value.
SELECT origin, id, record_no, name, cell, stripped,
       CASE WHEN stripped NOT IN ('9999.9', '999.9', '99.99', '999', '9999', '') THEN stripped END AS text,
       CASE WHEN regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN stripped::FLOAT END AS decimal_value,
       CASE WHEN text IS NOT NULL THEN decimal_value END AS number
FROM csv_cells
LEFT JOIN (
    SELECT origin, id, replace(stripped, '"', '') AS name, max(position) AS position
    FROM csv_cells
    WHERE record_no = 0
    GROUP BY ALL
) USING (origin, id, position)
WHERE record_no > 0
