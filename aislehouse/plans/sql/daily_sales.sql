SELECT transaction_date AS report_date, store_region, store_city, store_name, store_id, category,
  sum(total_amount) AS total_revenue_generated, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
  count(transaction_id) AS total_transaction_done, avg(total_amount) AS average_cart_size,
  count(DISTINCT customer_id) AS total_unique_customer
FROM pos_silver
GROUP BY transaction_date, store_region, store_city, store_name, store_id, category
