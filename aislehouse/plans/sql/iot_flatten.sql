SELECT event_id, sensor, json_extract_string(elem, '$.unit') AS sensor_unit,
  CASE WHEN json_type(elem, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(elem, '$.value') AS DOUBLE)
       WHEN json_type(elem, '$.value') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(elem, '$.value'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(json_extract_string(elem, '$.value')) AS DOUBLE) END AS sensor_value,
  battery_pct, store_floor AS store_floor_sensor, source_file
FROM (SELECT *, json_extract_string(elem, '$.sensor') AS sensor FROM iot_elements)
