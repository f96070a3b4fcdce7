SELECT rule, failed, total FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE lower(trim(order_status)) IN ('delivered', 'delayed') AND coalesce(quantity_received, 0) = 0) AS nothing_received,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM erp_bronze GROUP BY order_id HAVING count(*) > 1)) AS repeated_version,
    count(*) FILTER (WHERE coalesce(lower(trim(order_status)), '') NOT IN ('pending', 'shipped', 'delivered', 'delayed')) AS unknown_status,
    count(*) FILTER (WHERE is_late <> (actual_delivery > expected_delivery)) AS late_flag_mismatch,
    count(*) FILTER (WHERE lead_time_days <> (actual_delivery - CAST(order_date AS DATE))) AS lead_time_mismatch,
    count(*) FILTER (WHERE abs(total_cost - unit_cost * quantity_ordered) > 0.01) AS cost_mismatch
  FROM erp_bronze)
UNPIVOT (failed FOR rule IN (nothing_received, repeated_version, unknown_status, late_flag_mismatch,
  lead_time_mismatch, cost_mismatch))
