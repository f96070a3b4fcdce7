SELECT rule, failed, total FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE transaction_id IS NULL) AS null_key,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM pos_bronze WHERE transaction_id IS NOT NULL
       GROUP BY transaction_id HAVING count(*) > 1)) AS repeated_key,
    count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS clamped_quantity,
    count(*) FILTER (WHERE unit_price IS NULL OR unit_price <= 0) AS clamped_price,
    count(*) FILTER (WHERE discount_pct IS NULL OR discount_pct < 0) AS clamped_discount,
    count(*) FILTER (WHERE discount_pct > 100) AS discount_over_100,
    count(*) FILTER (WHERE abs(total_amount - quantity * unit_price * (1 - discount_pct / 100)) > 0.01) AS revenue_mismatch,
    count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer
  FROM pos_bronze)
UNPIVOT (failed FOR rule IN (null_key, repeated_key, clamped_quantity, clamped_price, clamped_discount,
  discount_over_100, revenue_mismatch, missing_customer))
