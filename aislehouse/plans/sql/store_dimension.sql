WITH sales AS (SELECT upper(trim(store_id)) AS store_key, * FROM pos_silver WHERE store_id IS NOT NULL),
modes AS (SELECT store_key, attr, arg_min(value, (-n, value)) AS value FROM (
    SELECT store_key, attr, value, count(*) AS n FROM (
      SELECT store_key, 'store_name' AS attr, store_name AS value FROM sales
      UNION ALL SELECT store_key, 'store_city', store_city FROM sales
      UNION ALL SELECT store_key, 'store_region', store_region FROM sales) WHERE value IS NOT NULL GROUP BY ALL)
  GROUP BY store_key, attr),
span AS (SELECT store_key, min(transaction_date) AS first_sale, max(transaction_date) AS last_sale FROM sales GROUP BY store_key),
ord AS (SELECT upper(trim(store_id)) AS store_key, count(*) AS orders FROM erp_silver WHERE store_id IS NOT NULL GROUP BY ALL),
keys AS (SELECT store_key FROM span UNION SELECT store_key FROM ord)
SELECT k.store_key,
  (SELECT value FROM modes m WHERE m.store_key = k.store_key AND attr = 'store_name') AS store_name,
  (SELECT value FROM modes m WHERE m.store_key = k.store_key AND attr = 'store_city') AS store_city,
  (SELECT value FROM modes m WHERE m.store_key = k.store_key AND attr = 'store_region') AS store_region,
  span.first_sale, span.last_sale, coalesce(ord.orders, 0) AS orders
FROM keys k LEFT JOIN span USING (store_key) LEFT JOIN ord USING (store_key)
