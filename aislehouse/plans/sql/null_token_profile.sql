SELECT column_name, v AS token, count(*) AS occurrences, v <> 'n/a' AS is_null_token
FROM (SELECT 'transaction_id' AS column_name, trim(transaction_id) AS v FROM pos_lines
  UNION ALL SELECT 'store_id' AS column_name, trim(store_id) AS v FROM pos_lines
  UNION ALL SELECT 'store_name' AS column_name, trim(store_name) AS v FROM pos_lines
  UNION ALL SELECT 'store_city' AS column_name, trim(store_city) AS v FROM pos_lines
  UNION ALL SELECT 'store_region' AS column_name, trim(store_region) AS v FROM pos_lines
  UNION ALL SELECT 'cashier_id' AS column_name, trim(cashier_id) AS v FROM pos_lines
  UNION ALL SELECT 'customer_id' AS column_name, trim(customer_id) AS v FROM pos_lines
  UNION ALL SELECT 'transaction_date' AS column_name, trim(transaction_date) AS v FROM pos_lines
  UNION ALL SELECT 'transaction_time' AS column_name, trim(transaction_time) AS v FROM pos_lines
  UNION ALL SELECT 'product_sku' AS column_name, trim(product_sku) AS v FROM pos_lines
  UNION ALL SELECT 'product_name' AS column_name, trim(product_name) AS v FROM pos_lines
  UNION ALL SELECT 'category' AS column_name, trim(category) AS v FROM pos_lines
  UNION ALL SELECT 'subcategory' AS column_name, trim(subcategory) AS v FROM pos_lines
  UNION ALL SELECT 'quantity' AS column_name, trim(quantity) AS v FROM pos_lines
  UNION ALL SELECT 'unit_price' AS column_name, trim(unit_price) AS v FROM pos_lines
  UNION ALL SELECT 'discount_pct' AS column_name, trim(discount_pct) AS v FROM pos_lines
  UNION ALL SELECT 'total_amount' AS column_name, trim(total_amount) AS v FROM pos_lines
  UNION ALL SELECT 'payment_method' AS column_name, trim(payment_method) AS v FROM pos_lines
  UNION ALL SELECT 'loyalty_points' AS column_name, trim(loyalty_points) AS v FROM pos_lines)
WHERE v IN ('', 'NULL', 'null', 'N/A', 'n/a') GROUP BY column_name, v
