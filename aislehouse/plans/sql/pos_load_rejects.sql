SELECT transaction_id, store_id, store_name, store_city, store_region, cashier_id, customer_id,
  transaction_date, transaction_time, product_sku, product_name, category, subcategory, quantity, unit_price,
  discount_pct, total_amount, payment_method, loyalty_points, landing_file AS source_file, field
FROM pos_checked WHERE field IS NOT NULL
