SELECT * FROM featured_fires
