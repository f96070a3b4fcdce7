SELECT landing_file, feed, min(landed_at) AS landed_at, count(*) AS records FROM (
  SELECT landing_file, 'pos' AS feed, landed_at FROM pos_lines
  UNION ALL SELECT landing_file, 'iot', landed_at FROM sensor_events
  UNION ALL SELECT landing_file, 'erp', landed_at FROM purchase_orders)
GROUP BY landing_file, feed
