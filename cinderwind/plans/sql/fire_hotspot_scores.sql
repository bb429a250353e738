WITH counts AS (
    SELECT year, least(floor(latitude), 89)::INT AS grid_row, if(longitude = 180, -180, floor(longitude))::INT AS grid_col,
           count(*) AS n
    FROM detections
    GROUP BY ALL
), years AS (
    SELECT year, sum(n) / 64800 AS mean, sqrt(sum(n * n) / 64800 - mean * mean) AS spread FROM counts GROUP BY year
), around AS (
    SELECT year, (grid_row + step // 3 - 1)::INT AS grid_row, ((grid_col + step % 3 - 1 + 540) % 360 - 180)::INT AS grid_col,
           sum(n)::BIGINT AS n_around
    FROM (SELECT *, unnest(range(9)) AS step FROM counts)
    GROUP BY ALL
)
SELECT year, grid_row, grid_col, coalesce(n, 0) AS n_detections, n_around,
       (n_around - size * mean) / (nullif(spread, 0) * sqrt(size * (64800 - size) / 64799)) AS z_score
FROM (SELECT *, if(grid_row IN (-90, 89), 6, 9) AS size FROM around WHERE grid_row BETWEEN -90 AND 89)
JOIN years USING (year)
LEFT JOIN counts USING (year, grid_row, grid_col)
