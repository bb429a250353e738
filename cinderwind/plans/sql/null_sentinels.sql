SELECT id AS file_id, record_no,
       any_value(text) FILTER (name = 'STATION') AS station,
       any_value(text) FILTER (name = 'DATE') AS obs_date,
       any_value(text) FILTER (name = 'DEWP') AS dewp,
       any_value(text) FILTER (name = 'FRSHTT') AS frshtt,
       any_value(text) FILTER (name = 'GUST') AS gust,
       any_value(text) FILTER (name = 'MAX') AS max_temp,
       any_value(text) FILTER (name = 'MIN') AS min_temp,
       any_value(text) FILTER (name = 'MXSPD') AS mxspd,
       any_value(text) FILTER (name = 'PRCP') AS prcp,
       any_value(text) FILTER (name = 'SLP') AS slp,
       any_value(text) FILTER (name = 'SNDP') AS sndp,
       any_value(text) FILTER (name = 'STP') AS stp,
       any_value(text) FILTER (name = 'TEMP') AS mean_temp,
       any_value(text) FILTER (name = 'VISIB') AS visib,
       any_value(text) FILTER (name = 'WDSP') AS wdsp
FROM named_cells
WHERE origin = 'weather files'
GROUP BY ALL
