SELECT CAST(events_ts AS DATE) AS event_date, store_id, store_name,
  avg(sensor_value) FILTER (WHERE sensor = 'footfall') AS avg_footfall,
  avg(sensor_value) FILTER (WHERE sensor = 'weight_kg') AS avg_weight,
  avg(sensor_value) FILTER (WHERE sensor = 'temp_c') AS avg_temp,
  avg(sensor_value) FILTER (WHERE sensor = 'power_kw') AS avg_power,
  avg(sensor_value) FILTER (WHERE sensor = 'humidity_pct') AS avg_humidity
FROM iot_silver GROUP BY CAST(events_ts AS DATE), store_id, store_name
