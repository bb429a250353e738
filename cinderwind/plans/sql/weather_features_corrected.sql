SELECT record_id, station, obs_day,
       ['winter', 'spring', 'summer', 'autumn'][(month(obs_day) + if(latitude >= -90 AND latitude < 0, 6, 0)) % 12 // 3 + 1]
           AS season,
       CASE WHEN isfinite(max_temp)
            THEN if(unit_system = 'imperial', (max_temp::DOUBLE - 32) * 5 / 9, max_temp) END AS max_temp_c,
       CASE WHEN isfinite(prcp) THEN if(unit_system = 'imperial', prcp::DOUBLE * 25.4, prcp) END AS prcp_mm,
       CASE WHEN isfinite(mxspd) THEN if(unit_system = 'imperial', mxspd::DOUBLE * 1.852, mxspd) END AS mxspd_kmh,
       coalesce(max_temp_c >= 35, false)::INT AS is_heatwave,
       coalesce(prcp_mm >= 20, false)::INT AS is_heavy_rain,
       coalesce(mxspd_kmh >= 40, false)::INT AS is_high_wind
FROM valid_reports LEFT JOIN stations USING (station)
