SELECT id AS file_id, record_no,
       any_value(cell) FILTER (name = 'STATION') AS station,
       any_value(cell) FILTER (name = 'DATE') AS obs_date,
       any_value(cell) FILTER (name = 'DEWP') AS dewp,
       any_value(cell) FILTER (name = 'FRSHTT') AS frshtt,
       any_value(cell) FILTER (name = 'GUST') AS gust,
       any_value(cell) FILTER (name = 'MAX') AS max_temp,
       any_value(cell) FILTER (name = 'MIN') AS min_temp,
       any_value(cell) FILTER (name = 'MXSPD') AS mxspd,
       any_value(cell) FILTER (name = 'PRCP') AS prcp,
       any_value(cell) FILTER (name = 'SLP') AS slp,
       any_value(cell) FILTER (name = 'SNDP') AS sndp,
       any_value(cell) FILTER (name = 'STP') AS stp,
       any_value(cell) FILTER (name = 'TEMP') AS mean_temp,
       any_value(cell) FILTER (name = 'VISIB') AS visib,
       any_value(cell) FILTER (name = 'WDSP') AS wdsp
FROM named_cells
WHERE origin = 'weather files'
GROUP BY ALL
