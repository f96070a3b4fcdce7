SELECT category, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  sum(total_amount) / nullif((SELECT sum(total_amount) FROM pos_silver), 0) AS revenue_share
FROM pos_silver GROUP BY category
