SELECT record_id, latitude, longitude, acq_date FROM valid_fires
