WITH readings AS (
  SELECT store_id, device_id, events_ts AS since, avg(sensor_value) AS kw FROM iot_silver
  WHERE sensor = 'power_kw' AND sensor_value IS NOT NULL AND device_id IS NOT NULL AND events_ts IS NOT NULL GROUP BY ALL),
periods AS (
  SELECT *, lead(since) OVER (PARTITION BY store_id, device_id ORDER BY since) AS until FROM readings),
days AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', since), until, INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
  FROM periods WHERE until IS NOT NULL),
parts AS (
  SELECT store_id, CAST(midnight AS DATE) AS day, kw,
    (epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since, midnight))) / 3.6e9 AS hours
  FROM days)
SELECT store_id, day, sum(kw * hours) AS energy_kwh, sum(hours) AS metered_hours FROM parts WHERE hours > 0 GROUP BY ALL
