SELECT store_id, payment_method, transactions, revenue,
  transactions / nullif(sum(transactions) OVER (PARTITION BY store_id), 0) AS share
FROM (SELECT store_id, payment_method, count(transaction_id) AS transactions, sum(total_amount) AS revenue
      FROM pos_silver GROUP BY store_id, payment_method)
