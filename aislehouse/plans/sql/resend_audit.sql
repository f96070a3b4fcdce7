SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT (transaction_id, store_id, store_name, store_city, store_region, cashier_id, customer_id,
    transaction_date, transaction_time, product_sku, product_name, category, subcategory, quantity, unit_price,
    discount_pct, total_amount, payment_method, loyalty_points)) AS versions,
  arg_min(source_file, (landed_at, source_file)) AS first_file,
  count(DISTINCT (transaction_id, store_id, store_name, store_city, store_region, cashier_id, customer_id,
    transaction_date, transaction_time, product_sku, product_name, category, subcategory, quantity, unit_price,
    discount_pct, total_amount, payment_method, loyalty_points)) > 1 AS changed
FROM pos_bronze WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
