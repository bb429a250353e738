SELECT name AS field, stripped AS sentinel, count(*) AS n_cells, count(DISTINCT id) AS n_files,
       stripped IN (own_marker, '') AS is_own_marker
FROM (
    SELECT *, CASE WHEN name IN ('TEMP', 'DEWP', 'MAX', 'MIN', 'SLP', 'STP') THEN '9999.9'
                   WHEN name IN ('VISIB', 'WDSP', 'MXSPD', 'GUST', 'SNDP') THEN '999.9'
                   WHEN name = 'PRCP' THEN '99.99' END AS own_marker
    FROM named_cells
)
WHERE origin = 'weather files' AND own_marker IS NOT NULL AND text IS NULL
GROUP BY ALL
