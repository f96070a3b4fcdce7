SELECT customer_id, CAST(DATE '2024-03-31' - max(transaction_date) AS INTEGER) AS recency_days,
  count(DISTINCT transaction_id) AS frequency, sum(total_amount) AS monetary
FROM pos_silver WHERE customer_id IS NOT NULL GROUP BY customer_id
