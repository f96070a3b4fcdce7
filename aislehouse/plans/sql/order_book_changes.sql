WITH days AS (
  SELECT order_id, CAST(landed_at AS DATE) AS changed_on, min(version_no) AS first_no, max(version_no) AS last_no
  FROM erp_applied GROUP BY ALL)
SELECT d.changed_on, d.order_id,
  o.order_status AS old_order_status, n.order_status AS new_order_status,
  o.quantity_received AS old_quantity_received, n.quantity_received AS new_quantity_received,
  o.actual_delivery AS old_actual_delivery, n.actual_delivery AS new_actual_delivery,
  o.is_late AS old_is_late, n.is_late AS new_is_late
FROM days d
JOIN erp_applied n ON n.order_id = d.order_id AND n.version_no = d.last_no
JOIN erp_applied o ON o.order_id = d.order_id AND o.version_no = greatest(d.first_no - 1, 1)
WHERE (o.order_status, o.quantity_received, o.actual_delivery, o.is_late)
  IS DISTINCT FROM (n.order_status, n.quantity_received, n.actual_delivery, n.is_late)
