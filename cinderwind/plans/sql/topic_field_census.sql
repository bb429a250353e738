SELECT feed, field, kind, count(*) AS n_messages,
       min(msg_time)::TIMESTAMP AS first_seen, max(msg_time)::TIMESTAMP AS last_seen,
       field = 'ingested_at' OR CASE feed
           WHEN 'fire' THEN field IN ('latitude', 'longitude', 'brightness', 'frp', 'confidence', 'acq_date', 'acq_time',
                                      'satellite', 'instrument', 'daynight')
           ELSE field IN ('STATION', 'DATE', 'DEWP', 'FRSHTT', 'GUST', 'MAX', 'MIN', 'MXSPD', 'PRCP', 'SLP', 'SNDP',
                          'STP', 'TEMP', 'VISIB', 'WDSP')
       END AS is_declared
FROM message_members
GROUP BY feed, field, kind
