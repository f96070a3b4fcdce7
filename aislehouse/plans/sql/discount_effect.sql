SELECT category, discount_pct, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  sum(total_amount) AS revenue, avg(unit_price) AS avg_unit_price
FROM pos_silver GROUP BY category, discount_pct
