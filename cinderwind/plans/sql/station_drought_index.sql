WITH days AS (
    SELECT station, obs_day, greatest(prcp::DOUBLE, 0) AS rain,
           365 * avg(rain) OVER (PARTITION BY station) AS annual_rain,
           0.001 * (0.968 * exp(0.0875 * max_temp::DOUBLE + 1.5552) - 8.3) / (1 + 10.88 * exp(-0.001736 * annual_rain))
               AS factor
    FROM station_days
)
SELECT station, obs_day,
       list_reduce(
           list([greatest(rain - 5.08, 0), least(greatest(factor, 0), 1)]) OVER (PARTITION BY station ORDER BY obs_day),
           lambda deficit, today: [203.2 - (203.2 - greatest(deficit[1] - today[1], 0)) * (1 - today[2])],
           [0::DOUBLE]
       )[1] AS drought_index
FROM days
