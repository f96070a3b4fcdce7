SELECT product_sku, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  avg(discount_pct) AS avg_discount_pct, count(DISTINCT customer_id) AS customers
FROM pos_silver GROUP BY product_sku
