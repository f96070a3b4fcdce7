SELECT CAST(events_ts AS DATE) AS day, firmware, count(DISTINCT device_id) AS devices,
  count(DISTINCT store_id) AS stores
FROM iot_bronze WHERE events_ts IS NOT NULL AND device_id IS NOT NULL AND firmware IS NOT NULL
GROUP BY CAST(events_ts AS DATE), firmware
