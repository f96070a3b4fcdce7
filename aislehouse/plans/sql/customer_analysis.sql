SELECT customer_id, sum(total_amount) AS total_spend, count(DISTINCT transaction_id) AS transactions,
  CAST(sum(loyalty_points) AS BIGINT) AS loyalty_points, min(transactions_ts) AS first_purchase,
  max(transactions_ts) AS last_purchase
FROM pos_silver WHERE customer_id IS NOT NULL GROUP BY customer_id
