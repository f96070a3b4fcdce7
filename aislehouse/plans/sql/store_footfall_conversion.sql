SELECT coalesce(s.store_id, f.store_id) AS store_id, coalesce(s.day, f.day) AS day,
  coalesce(s.transactions, 0) AS transactions, f.footfall,
  coalesce(s.transactions, 0) / nullif(f.footfall, 0) AS conversion
FROM (SELECT store_id, transaction_date AS day, count(transaction_id) AS transactions FROM pos_silver
      WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL) s
FULL OUTER JOIN (SELECT store_id, CAST(events_ts AS DATE) AS day, sum(sensor_value) AS footfall FROM iot_silver
      WHERE sensor = 'footfall' AND store_id IS NOT NULL AND events_ts IS NOT NULL GROUP BY ALL) f
  ON s.store_id = f.store_id AND s.day = f.day
