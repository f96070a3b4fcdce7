SELECT feed, lag_days, count(*) AS rows FROM (
  SELECT 'pos' AS feed, CAST(CAST(landed_at AS DATE) - transaction_date AS INTEGER) AS lag_days FROM pos_bronze
  UNION ALL
  SELECT 'iot', CAST(CAST(landed_at AS DATE) - CAST(events_ts AS DATE) AS INTEGER) FROM iot_bronze)
GROUP BY feed, lag_days
