SELECT CAST(events_ts AS DATE) AS event_date, store_id, count(*) AS readings,
  count(*) FILTER (WHERE upper(trim(sensor_unit)) = 'F') AS converted,
  avg(c) AS avg_temp_c, min(c) AS min_temp_c, max(c) AS max_temp_c
FROM (SELECT *, CASE WHEN upper(trim(sensor_unit)) = 'F' THEN (sensor_value - 32) * 5 / 9
                     WHEN upper(trim(sensor_unit)) = 'C' THEN sensor_value END AS c
      FROM iot_silver
      WHERE lower(trim(sensor)) = 'temp_c' AND sensor_value IS NOT NULL AND events_ts IS NOT NULL)
WHERE c IS NOT NULL
GROUP BY CAST(events_ts AS DATE), store_id
