SELECT * FROM erp_silver
