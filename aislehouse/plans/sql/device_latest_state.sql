SELECT device_id, events_ts AS last_seen, store_id, event_type, firmware, battery_pct,
  store_floor
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY events_ts DESC, event_id DESC NULLS LAST) AS rn
      FROM iot_bronze WHERE device_id IS NOT NULL AND events_ts IS NOT NULL) WHERE rn = 1
