WITH totals AS (
    SELECT (3 - grouping(year) - grouping(month) - grouping(satellite))::INT AS level, year, month, satellite,
           count(*) AS n_detections, count(DISTINCT (lat_bucket, lon_bucket)) AS n_cells, sum(finite_frp) AS frp_sum
    FROM detections
    GROUP BY ROLLUP (year, month, satellite)
    HAVING count(*) > 0
)
SELECT later.*, later.n_detections / earlier.n_detections AS yearly_ratio
FROM totals later
LEFT JOIN totals earlier ON earlier.level = later.level AND earlier.year = later.year - 1
      AND earlier.month IS NOT DISTINCT FROM later.month AND earlier.satellite IS NOT DISTINCT FROM later.satellite
