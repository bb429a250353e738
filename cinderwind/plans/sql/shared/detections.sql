-- The valid fire records that lie on the globe.
SELECT * EXCLUDE (ingested_at) REPLACE (acq_date::DATE AS acq_date),
       trunc(latitude)::INT AS lat_bucket, trunc(longitude)::INT AS lon_bucket,
       floor(latitude::DOUBLE * 128)::INT AS pixel_row, floor(longitude::DOUBLE * 128)::INT AS pixel_col,
       CASE WHEN isfinite(frp) THEN frp END AS finite_frp,
       CASE WHEN regexp_full_match(acq_time, '\d{1,4}(\.0)?') THEN acq_time::DOUBLE::INT END AS hhmm,
       CASE WHEN hhmm // 100 < 24 AND hhmm % 100 < 60 THEN hhmm // 100 * 60 + hhmm % 100 END AS minute_of_day
FROM valid_fires
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
