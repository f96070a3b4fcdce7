SELECT supplier_id, lower(trim(category)) AS category_key,
  CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders, avg(unit_cost) AS avg_unit_cost,
  CAST(sum(quantity_ordered) AS BIGINT) AS units_ordered
FROM erp_silver GROUP BY ALL
