SELECT event_id, device_id, sensor, events_ts, sensor_value, mean_value, std_value,
  (sensor_value - mean_value) / std_value AS z
FROM (SELECT *, avg(sensor_value) OVER (PARTITION BY device_id, sensor) AS mean_value,
        stddev_pop(sensor_value) OVER (PARTITION BY device_id, sensor) AS std_value
      FROM iot_silver WHERE sensor_value IS NOT NULL)
WHERE std_value > 0 AND abs(sensor_value - mean_value) > 3 * std_value
