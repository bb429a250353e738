WITH codes AS (
    SELECT station, upper(trim(station, E' \t\r\n\f')) AS tidy,
           ltrim(if(regexp_full_match(tidy, '\d+\.0|\d\.\d+E\+?\d+'), try_cast(tidy AS DECIMAL(38, 0))::TEXT, tidy), '0')
               AS essence
    FROM (SELECT station FROM stations UNION SELECT station FROM valid_reports)
), registry AS (
    SELECT essence, any_value(station) AS registered_station
    FROM stations JOIN codes USING (station)
    WHERE essence <> ''
    GROUP BY essence
    HAVING count(*) = 1
)
SELECT station, count(*) AS n_reports, registered_station
FROM valid_reports
ANTI JOIN stations USING (station)
JOIN codes USING (station)
LEFT JOIN registry USING (essence)
GROUP BY ALL
