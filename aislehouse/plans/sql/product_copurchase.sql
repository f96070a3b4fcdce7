WITH items AS (
  SELECT DISTINCT customer_id, store_id, transaction_date, product_sku FROM pos_silver
  WHERE customer_id IS NOT NULL AND product_sku IS NOT NULL AND transaction_date IS NOT NULL)
SELECT a.product_sku AS sku_a, b.product_sku AS sku_b, count(*) AS baskets
FROM items a JOIN items b
  ON a.customer_id = b.customer_id AND a.store_id IS NOT DISTINCT FROM b.store_id
 AND a.transaction_date = b.transaction_date AND a.product_sku < b.product_sku
GROUP BY a.product_sku, b.product_sku
HAVING count(*) >= 3
