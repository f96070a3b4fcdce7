WITH outcomes AS (
  SELECT 'pos' AS feed, landed_at, 1 AS landed, 0 AS loaded, 0 AS inserted FROM pos_lines
  UNION ALL SELECT 'iot', landed_at, 1, 0, 0 FROM sensor_events
  UNION ALL SELECT 'erp', landed_at, 1, 0, 0 FROM purchase_orders
  UNION ALL SELECT 'pos', landed_at, 0, 1, 0 FROM pos_bronze
  UNION ALL SELECT 'iot', landed_at, 0, 1, 0 FROM iot_bronze
  UNION ALL SELECT 'erp', landed_at, 0, 1, 0 FROM erp_bronze
  UNION ALL SELECT 'pos', landed_at, 0, 0, 1 FROM pos_first
  UNION ALL SELECT 'iot', landed_at, 0, 0, 1 FROM iot_first
  UNION ALL SELECT 'erp', landed_at, 0, 0, 1 FROM erp_applied WHERE version_no = 1)
SELECT feed, CAST(landed_at AS DATE) AS landed_on, sum(landed) AS landed, sum(landed) - sum(loaded) AS rejected,
  sum(loaded) AS loaded, sum(inserted) AS inserted, sum(loaded) - sum(inserted) AS not_inserted
FROM outcomes GROUP BY ALL
