SELECT year, zoom::INT AS zoom,
       greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (longitude::DOUBLE + 180) / 360)))::INT AS tile_x,
       greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)))::INT AS tile_y,
       count(*) AS n_detections, sum(finite_frp) AS frp_sum, max(finite_frp) AS frp_max
FROM (SELECT *, unnest(range(11)) AS zoom FROM detections)
GROUP BY ALL
