WITH RECURSIVE burns AS (
    SELECT DISTINCT pixel_row, pixel_col, acq_date FROM detections
), parents AS (
    SELECT child, parent
    FROM (SELECT burns AS child, acq_date - unnest([1, 2]) AS earlier_date FROM burns)
    JOIN burns parent ON parent.acq_date = earlier_date
    WHERE abs(parent.pixel_row - child.pixel_row) <= 1 AND abs(parent.pixel_col - child.pixel_col) <= 1
    QUALIFY row_number() OVER (PARTITION BY child ORDER BY parent.acq_date DESC, parent.pixel_row, parent.pixel_col) = 1
), traced AS (
    SELECT burns AS burn, burns AS origin, 0 AS n_steps FROM burns WHERE burns NOT IN (SELECT child FROM parents)
    UNION ALL
    SELECT child, origin, n_steps + 1 FROM traced JOIN parents ON parent = burn
)
SELECT burn.pixel_row, burn.pixel_col, burn.acq_date,
       origin.pixel_row AS origin_row, origin.pixel_col AS origin_col, origin.acq_date AS origin_date, n_steps
FROM traced
