-- One typed record per weather message.
SELECT message_id,
       any_value(text) FILTER (field = 'STATION') AS station,
       any_value(text) FILTER (field = 'DATE') AS obs_date,
       any_value(number) FILTER (field = 'DEWP')::FLOAT AS dewp,
       any_value(text) FILTER (field = 'FRSHTT') AS frshtt,
       any_value(number) FILTER (field = 'GUST')::FLOAT AS gust,
       any_value(number) FILTER (field = 'MAX')::FLOAT AS max_temp,
       any_value(number) FILTER (field = 'MIN')::FLOAT AS min_temp,
       any_value(number) FILTER (field = 'MXSPD')::FLOAT AS mxspd,
       any_value(number) FILTER (field = 'PRCP')::FLOAT AS prcp,
       any_value(number) FILTER (field = 'SLP')::FLOAT AS slp,
       any_value(number) FILTER (field = 'SNDP')::FLOAT AS sndp,
       any_value(number) FILTER (field = 'STP')::FLOAT AS stp,
       any_value(number) FILTER (field = 'TEMP')::FLOAT AS mean_temp,
       any_value(number) FILTER (field = 'VISIB')::FLOAT AS visib,
       any_value(number) FILTER (field = 'WDSP')::FLOAT AS wdsp,
       any_value(number) FILTER (field = 'RH')::FLOAT AS rh,
       any_value(number) FILTER (field = 'ingested_at')::DOUBLE AS ingested_at,
       msg_time::TIMESTAMP AS kafka_timestamp
FROM message_texts LEFT JOIN message_members USING (feed, message_id, msg_time)
WHERE feed = 'weather'
GROUP BY message_id, msg_time
