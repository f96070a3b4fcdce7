WITH sales AS (
  SELECT upper(trim(store_id)) AS store_key, product_sku, transaction_date AS day FROM pos_silver
  WHERE quantity > 0 AND transaction_date IS NOT NULL),
delivered AS (
  SELECT order_id, upper(trim(store_id)) AS store_key, product_sku, actual_delivery FROM erp_silver
  WHERE actual_delivery IS NOT NULL AND store_id IS NOT NULL AND product_sku IS NOT NULL),
gaps AS (
  SELECT o.*,
    (SELECT max(day) FROM sales s WHERE s.store_key = o.store_key AND s.product_sku = o.product_sku
       AND s.day < o.actual_delivery) AS last_sale_before,
    (SELECT min(day) FROM sales s WHERE s.store_key = o.store_key AND s.product_sku = o.product_sku
       AND s.day >= o.actual_delivery) AS next_sale
  FROM delivered o)
SELECT *, actual_delivery - last_sale_before AS days_unsold, next_sale - actual_delivery AS days_to_sale FROM gaps
