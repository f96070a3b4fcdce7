SELECT store_id, CAST(hour(transactions_ts) AS INTEGER) AS hour, count(transaction_id) AS transactions,
  CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue
FROM pos_silver WHERE transactions_ts IS NOT NULL GROUP BY store_id, hour(transactions_ts)
