-- The clean records of the weather files and API responses.
SELECT origin, id, record_no,
       any_value(text) FILTER (name = 'STATION') AS station,
       any_value(text) FILTER (name = 'DATE') AS obs_date,
       any_value(number) FILTER (name = 'DEWP') AS dewp,
       any_value(text) FILTER (name = 'FRSHTT') AS frshtt,
       any_value(number) FILTER (name = 'GUST') AS gust,
       any_value(number) FILTER (name = 'MAX') AS max_temp,
       any_value(number) FILTER (name = 'MIN') AS min_temp,
       any_value(number) FILTER (name = 'MXSPD') AS mxspd,
       any_value(number) FILTER (name = 'PRCP') AS prcp,
       any_value(number) FILTER (name = 'SLP') AS slp,
       any_value(number) FILTER (name = 'SNDP') AS sndp,
       any_value(number) FILTER (name = 'STP') AS stp,
       any_value(number) FILTER (name = 'TEMP') AS mean_temp,
       any_value(number) FILTER (name = 'VISIB') AS visib,
       any_value(number) FILTER (name = 'WDSP') AS wdsp
FROM named_cells
WHERE origin LIKE 'weather %'
GROUP BY ALL
