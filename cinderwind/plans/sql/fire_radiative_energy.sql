WITH sightings AS (
    SELECT pixel_row, pixel_col, acq_date + to_minutes(minute_of_day) AS seen_at, max(finite_frp)::DOUBLE AS power
    FROM detections
    WHERE finite_frp >= 0 AND minute_of_day IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT a.*, epoch(b.seen_at - a.seen_at) AS seconds, b.power AS next_power
    FROM sightings a
    ASOF JOIN sightings b ON a.pixel_row = b.pixel_row AND a.pixel_col = b.pixel_col AND a.seen_at < b.seen_at
)
SELECT year(seen_at)::INT AS year, month(seen_at)::INT AS month,
       floor(pixel_row / 128)::INT AS grid_row, floor(pixel_col / 128)::INT AS grid_col,
       sum(seconds) / 3600 AS pixel_hours, sum(seconds * (power + next_power) / 2) AS energy_mj,
       energy_mj * 0.368 / 1000 AS biomass_tonnes
FROM spans
WHERE seconds <= 24 * 3600
GROUP BY year, month, grid_row, grid_col
