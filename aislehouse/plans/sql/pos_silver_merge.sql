SELECT * FROM pos_silver
