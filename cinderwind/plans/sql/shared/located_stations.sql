-- The stations that lie on the globe.
SELECT station, latitude, longitude, trunc(latitude)::INT AS lat_bucket, trunc(longitude)::INT AS lon_bucket
FROM stations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
