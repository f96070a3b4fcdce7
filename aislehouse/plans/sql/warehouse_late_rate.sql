SELECT warehouse_id, CAST(date_trunc('week', expected_delivery) AS DATE) AS week_start,
  count(*) AS delivered, count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE is_late) / count(*) AS late_rate
FROM erp_latest WHERE is_late IS NOT NULL AND expected_delivery IS NOT NULL GROUP BY ALL
