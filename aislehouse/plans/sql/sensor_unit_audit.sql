SELECT sensor, sensor_unit, count(*) AS readings, count(sensor_value) AS numeric,
  min(sensor_value) AS min_value, max(sensor_value) AS max_value, avg(sensor_value) AS mean_value
FROM iot_silver GROUP BY sensor, sensor_unit
