SELECT record_id, year, month, day FROM valid_fires
