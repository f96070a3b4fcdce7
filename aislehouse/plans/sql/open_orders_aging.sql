SELECT warehouse_id, band, count(*) AS orders, CAST(sum(quantity_ordered) AS BIGINT) AS units,
  min(order_date) AS oldest_order_date
FROM (SELECT *, CASE WHEN DATE '2024-03-31' - CAST(order_date AS DATE) <= 6 THEN '0-6'
                     WHEN DATE '2024-03-31' - CAST(order_date AS DATE) <= 13 THEN '7-13'
                     WHEN DATE '2024-03-31' - CAST(order_date AS DATE) <= 29 THEN '14-29' ELSE '30+' END AS band
      FROM erp_latest WHERE lower(trim(order_status)) IN ('pending', 'shipped'))
GROUP BY warehouse_id, band
