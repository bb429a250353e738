SELECT id AS file_id, record_no,
       any_value(text) FILTER (name = 'STATION') AS station,
       any_value(text) FILTER (name = 'DATE') AS obs_date,
       any_value(decimal_value) FILTER (name = 'DEWP' AND stripped <> '9999.9') AS dewp,
       any_value(text) FILTER (name = 'FRSHTT') AS frshtt,
       any_value(decimal_value) FILTER (name = 'GUST' AND stripped <> '999.9') AS gust,
       any_value(decimal_value) FILTER (name = 'MAX' AND stripped <> '9999.9') AS max_temp,
       any_value(decimal_value) FILTER (name = 'MIN' AND stripped <> '9999.9') AS min_temp,
       any_value(decimal_value) FILTER (name = 'MXSPD' AND stripped <> '999.9') AS mxspd,
       any_value(decimal_value) FILTER (name = 'PRCP' AND stripped <> '99.99') AS prcp,
       any_value(decimal_value) FILTER (name = 'SLP' AND stripped <> '9999.9') AS slp,
       any_value(decimal_value) FILTER (name = 'SNDP' AND stripped <> '999.9') AS sndp,
       any_value(decimal_value) FILTER (name = 'STP' AND stripped <> '9999.9') AS stp,
       any_value(decimal_value) FILTER (name = 'TEMP' AND stripped <> '9999.9') AS mean_temp,
       any_value(decimal_value) FILTER (name = 'VISIB' AND stripped <> '999.9') AS visib,
       any_value(decimal_value) FILTER (name = 'WDSP' AND stripped <> '999.9') AS wdsp
FROM named_cells
WHERE origin = 'weather files'
GROUP BY ALL
