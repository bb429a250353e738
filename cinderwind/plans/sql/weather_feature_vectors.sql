WITH features AS (
    SELECT record_id,
           mean_temp, dewp, slp, stp, visib, wdsp, mxspd, prcp, sndp, temp_range, pressure_delta, wind_gust_ratio,
           month, day, day_of_week, week_of_year, quarter, is_heatwave, is_heavy_rain, is_high_wind
    FROM featured_reports
), finite AS (
    SELECT record_id, CASE WHEN isfinite(COLUMNS(* EXCLUDE record_id)) THEN COLUMNS(* EXCLUDE record_id)::DOUBLE END
    FROM features
)
SELECT record_id, coalesce(COLUMNS(* EXCLUDE record_id), avg(COLUMNS(* EXCLUDE record_id)) OVER (), 0),
       20 - list_count(list_value(*COLUMNS(* EXCLUDE record_id)))::INT AS n_filled
FROM finite
