SELECT rule, failed, total FROM (
  SELECT 'no_readings' AS rule, count(*) FILTER (WHERE n_readings = 0) AS failed, count(*) AS total FROM iot_bronze
  UNION ALL SELECT 'missing_timestamp', count(*) FILTER (WHERE events_ts IS NULL), count(*) FROM iot_bronze
  UNION ALL SELECT 'missing_metadata', count(*) FILTER (WHERE coalesce(json_type(body, '$.metadata'), 'NULL') = 'NULL'), count(*) FROM iot_bronze
  UNION ALL SELECT 'repeated_event', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM iot_bronze
      WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)), count(*) FROM iot_bronze
  UNION ALL SELECT 'bad_value', count(*) FILTER (WHERE NOT (json_type(elem, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      OR (json_type(elem, '$.value') = 'VARCHAR' AND regexp_full_match(json_extract_string(elem, '$.value'),
          '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))) OR json_type(elem, '$.value') IS NULL), count(*) FROM iot_elements
  UNION ALL SELECT 'unlisted_sensor', count(*) FILTER (WHERE coalesce(json_extract_string(elem, '$.sensor'), '')
      NOT IN ('footfall', 'weight_kg', 'temp_c', 'power_kw', 'humidity_pct')), count(*) FROM iot_elements)
