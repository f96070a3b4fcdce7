SELECT order_id, landing_file AS source_file, over_column AS column_name,
  CAST(length(CASE over_column WHEN 'order_id' THEN order_id WHEN 'store_id' THEN store_id
    WHEN 'store_city' THEN store_city WHEN 'supplier_id' THEN supplier_id WHEN 'supplier_name' THEN supplier_name
    WHEN 'supplier_city' THEN supplier_city WHEN 'product_sku' THEN product_sku WHEN 'category' THEN category
    WHEN 'order_status' THEN order_status ELSE warehouse_id END) AS INTEGER) AS length
FROM erp_checked WHERE over_column IS NOT NULL
