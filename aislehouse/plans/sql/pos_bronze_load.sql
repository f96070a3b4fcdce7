SELECT * EXCLUDE (landed_at, rec) FROM pos_bronze
