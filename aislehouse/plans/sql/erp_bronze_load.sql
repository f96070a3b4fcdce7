SELECT * EXCLUDE (landed_at, status_rank, rec) FROM erp_bronze
