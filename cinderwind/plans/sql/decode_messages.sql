SELECT * FROM decoded_fire
