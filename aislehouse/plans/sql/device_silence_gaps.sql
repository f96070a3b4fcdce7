SELECT device_id, gap_start, gap_end,
  epoch_us(gap_end - gap_start) / 3600000000.0 AS gap_hours
FROM (SELECT device_id, events_ts AS gap_start, lead(events_ts) OVER (PARTITION BY device_id ORDER BY events_ts) AS gap_end
      FROM (SELECT DISTINCT device_id, events_ts FROM iot_bronze WHERE device_id IS NOT NULL AND events_ts IS NOT NULL))
WHERE gap_end - gap_start > INTERVAL 6 HOUR
