SELECT poll_id, http_status, record_no,
       any_value(cell) FILTER (name = 'latitude') AS latitude,
       any_value(cell) FILTER (name = 'longitude') AS longitude,
       any_value(cell) FILTER (name = 'brightness') AS brightness,
       any_value(cell) FILTER (name = 'frp') AS frp,
       any_value(cell) FILTER (name = 'confidence') AS confidence,
       any_value(cell) FILTER (name = 'acq_date') AS acq_date,
       any_value(cell) FILTER (name = 'acq_time') AS acq_time,
       any_value(cell) FILTER (name = 'satellite') AS satellite,
       any_value(cell) FILTER (name = 'instrument') AS instrument,
       any_value(cell) FILTER (name = 'daynight') AS daynight
FROM named_cells JOIN fire_polls ON origin = 'fire polls' AND id = poll_id
GROUP BY ALL
