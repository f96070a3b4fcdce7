SELECT sum(total_amount) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
  count(DISTINCT transaction_id) AS transactions,
  sum(total_amount) / nullif(count(DISTINCT transaction_id), 0) AS average_order_value
FROM pos_silver
