-- The clean records of the fire files and API responses.
SELECT origin, id, record_no,
       any_value(number) FILTER (name = 'latitude') AS latitude,
       any_value(number) FILTER (name = 'longitude') AS longitude,
       any_value(number) FILTER (name = 'brightness') AS brightness,
       any_value(number) FILTER (name = 'frp') AS frp,
       any_value(text) FILTER (name = 'confidence') AS confidence,
       any_value(text) FILTER (name = 'acq_date') AS acq_date,
       any_value(text) FILTER (name = 'acq_time') AS acq_time,
       any_value(text) FILTER (name = 'satellite') AS satellite,
       any_value(text) FILTER (name = 'instrument') AS instrument,
       any_value(text) FILTER (name = 'daynight') AS daynight
FROM named_cells
WHERE origin LIKE 'fire %'
GROUP BY ALL
