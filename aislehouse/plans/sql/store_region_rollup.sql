SELECT CASE grouping(store_region, store_city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
    WHEN 3 THEN 'region' ELSE 'total' END AS level,
  store_region, store_city, store_id, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT transaction_id) AS transactions
FROM pos_silver GROUP BY ROLLUP (store_region, store_city, store_id)
