SELECT coalesce(r.store_key, s.store_key) AS store_key, coalesce(r.product_sku, s.product_sku) AS product_sku,
  coalesce(r.units_received, 0) AS units_received, coalesce(s.units_sold, 0) AS units_sold,
  coalesce(r.units_received, 0) - coalesce(s.units_sold, 0) AS net_units
FROM (SELECT upper(trim(store_id)) AS store_key, product_sku, CAST(coalesce(sum(quantity_received), 0) AS BIGINT) AS units_received
      FROM erp_latest WHERE lower(trim(order_status)) IN ('delivered', 'delayed') AND store_id IS NOT NULL
        AND product_sku IS NOT NULL GROUP BY ALL) r
FULL OUTER JOIN (SELECT upper(trim(store_id)) AS store_key, product_sku, CAST(sum(quantity) AS BIGINT) AS units_sold
      FROM pos_silver WHERE store_id IS NOT NULL AND product_sku IS NOT NULL GROUP BY ALL) s
  ON r.store_key = s.store_key AND r.product_sku = s.product_sku
