SELECT store_id, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT transaction_id) AS transactions, count(DISTINCT customer_id) AS customers
FROM pos_silver GROUP BY store_id
