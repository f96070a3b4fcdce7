SELECT store_id, sensor, CAST(hour(events_ts) AS INTEGER) AS hour, count(*) AS readings,
  avg(sensor_value) AS mean_value, min(sensor_value) AS min_value, max(sensor_value) AS max_value
FROM iot_silver WHERE events_ts IS NOT NULL AND sensor_value IS NOT NULL
  AND sensor IN ('footfall', 'weight_kg', 'temp_c', 'power_kw', 'humidity_pct')
GROUP BY store_id, sensor, hour(events_ts)
