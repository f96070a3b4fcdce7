-- Layers shared by the reference queries: bronze, silver and version choices of the
-- three feeds, written as common table expressions over the landed-record tables.
pos_text AS (
  SELECT
    CASE WHEN trim(transaction_id) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(transaction_id) END AS transaction_id,
    CASE WHEN trim(store_id) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(store_id) END AS store_id,
    CASE WHEN trim(store_name) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(store_name) END AS store_name,
    CASE WHEN trim(store_city) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(store_city) END AS store_city,
    CASE WHEN trim(store_region) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(store_region) END AS store_region,
    CASE WHEN trim(cashier_id) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(cashier_id) END AS cashier_id,
    CASE WHEN trim(customer_id) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(customer_id) END AS customer_id,
    CASE WHEN trim(transaction_date) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(transaction_date) END AS transaction_date,
    CASE WHEN trim(transaction_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(transaction_time) END AS transaction_time,
    CASE WHEN trim(product_sku) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(product_sku) END AS product_sku,
    CASE WHEN trim(product_name) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(product_name) END AS product_name,
    CASE WHEN trim(category) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(category) END AS category,
    CASE WHEN trim(subcategory) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(subcategory) END AS subcategory,
    CASE WHEN trim(quantity) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(quantity) END AS quantity,
    CASE WHEN trim(unit_price) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(unit_price) END AS unit_price,
    CASE WHEN trim(discount_pct) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(discount_pct) END AS discount_pct,
    CASE WHEN trim(total_amount) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(total_amount) END AS total_amount,
    CASE WHEN trim(payment_method) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(payment_method) END AS payment_method,
    CASE WHEN trim(loyalty_points) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(loyalty_points) END AS loyalty_points,
    landing_file, landed_at, row_number() OVER () AS rec
  FROM pos_lines
),
pos_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END AS v_date,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS v_qty,
    CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(unit_price AS DOUBLE) END AS v_price,
    CASE WHEN regexp_full_match(discount_pct, '[+-]?[0-9]+') THEN TRY_CAST(discount_pct AS BIGINT) END AS v_disc,
    CASE WHEN regexp_full_match(total_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(total_amount AS DOUBLE) END AS v_total,
    CASE WHEN regexp_full_match(loyalty_points, '[+-]?[0-9]+') THEN TRY_CAST(loyalty_points AS BIGINT) END AS v_points
  FROM pos_text
),
pos_checked AS (
  SELECT *,
    CASE WHEN transaction_date IS NOT NULL AND v_date IS NULL THEN 'transaction_date'
         WHEN quantity IS NOT NULL AND v_qty IS NULL THEN 'quantity'
         WHEN unit_price IS NOT NULL AND v_price IS NULL THEN 'unit_price'
         WHEN discount_pct IS NOT NULL AND v_disc IS NULL THEN 'discount_pct'
         WHEN total_amount IS NOT NULL AND v_total IS NULL THEN 'total_amount'
         WHEN loyalty_points IS NOT NULL AND v_points IS NULL THEN 'loyalty_points' END AS field
  FROM pos_parsed
),
pos_bronze AS (
  SELECT transaction_id, store_id, store_name, store_city, store_region, cashier_id, customer_id,
         v_date AS transaction_date, transaction_time, product_sku, product_name, category, subcategory,
         v_qty AS quantity, v_price AS unit_price, v_disc AS discount_pct, v_total AS total_amount,
         payment_method, v_points AS loyalty_points, landing_file AS source_file, landed_at, rec
  FROM pos_checked WHERE field IS NULL
),
pos_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, rec) AS rn
    FROM pos_bronze WHERE transaction_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT * FROM pos_bronze WHERE transaction_id IS NULL
),
pos_silver AS (
  SELECT f.transaction_id, f.store_id, f.store_name, f.store_city, f.store_region, f.cashier_id, f.customer_id,
    f.transaction_date, f.transaction_time, f.product_sku, f.product_name, upper(f.category) AS category,
    f.subcategory,
    CASE WHEN f.quantity > 0 THEN f.quantity ELSE 0 END AS quantity,
    CASE WHEN f.unit_price > 0 THEN f.unit_price ELSE 0 END AS unit_price,
    CASE WHEN f.discount_pct >= 0 THEN f.discount_pct ELSE 0 END AS discount_pct,
    f.total_amount,
    CASE WHEN upper(f.payment_method) = 'CREDIT CARD' THEN 'CC'
         WHEN upper(f.payment_method) = 'DEBIT CARD' THEN 'DC' ELSE f.payment_method END AS payment_method,
    f.loyalty_points, f.source_file,
    CASE WHEN regexp_full_match(f.transaction_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(CAST(f.transaction_date AS VARCHAR) || ' ' || f.transaction_time AS TIMESTAMP) END AS transactions_ts,
    f.quantity * f.unit_price - f.quantity * f.unit_price * f.discount_pct / 100 AS line_total
  FROM pos_first f
),
iot_bronze AS (
  SELECT json_extract_string(body, '$.event_id') AS event_id,
    json_extract_string(body, '$.event_type') AS event_type,
    json_extract_string(body, '$.store_id') AS store_id,
    json_extract_string(body, '$.store_name') AS store_name,
    TRY_CAST(json_extract_string(body, '$.timestamp') AS TIMESTAMP) AS events_ts,
    json_extract_string(body, '$.device_id') AS device_id,
    json_extract_string(body, '$.metadata.firmware') AS firmware,
    CASE WHEN json_type(body, '$.metadata.battery_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(ROUND(CAST(json_extract_string(body, '$.metadata.battery_pct') AS DECIMAL(38, 10))) AS BIGINT)
         WHEN json_type(body, '$.metadata.battery_pct') = 'VARCHAR'
           THEN CAST(ROUND(TRY_CAST(trim(json_extract_string(body, '$.metadata.battery_pct')) AS DECIMAL(38, 10))) AS BIGINT)
    END AS battery_pct,
    CASE WHEN json_type(body, '$.metadata.store_floor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(ROUND(CAST(json_extract_string(body, '$.metadata.store_floor') AS DECIMAL(38, 10))) AS BIGINT)
         WHEN json_type(body, '$.metadata.store_floor') = 'VARCHAR'
           THEN CAST(ROUND(TRY_CAST(trim(json_extract_string(body, '$.metadata.store_floor')) AS DECIMAL(38, 10))) AS BIGINT)
    END AS store_floor,
    CASE WHEN json_type(body, '$.readings') = 'ARRAY' THEN json_array_length(body, '$.readings') ELSE 0 END AS n_readings,
    body, landing_file AS source_file, landed_at, row_number() OVER () AS rec
  FROM sensor_events
),
iot_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, source_file, rec) AS rn
    FROM iot_bronze WHERE event_id IS NOT NULL AND n_readings > 0) WHERE rn = 1
  UNION ALL
  SELECT * FROM iot_bronze WHERE event_id IS NULL AND n_readings > 0
),
iot_elements AS (
  SELECT b.*, unnest(CAST(json_extract(b.body, '$.readings') AS JSON[])) AS elem
  FROM iot_bronze b WHERE b.n_readings > 0
),
iot_first_elements AS (
  SELECT b.*, unnest(CAST(json_extract(b.body, '$.readings') AS JSON[])) AS elem
  FROM iot_first b
),
iot_silver AS (
  SELECT event_id, event_type, store_id, store_name, events_ts, device_id, firmware, battery_pct,
    store_floor AS store_floor_sensor,
    json_extract_string(elem, '$.sensor') AS sensor,
    CASE WHEN json_type(elem, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract_string(elem, '$.value') AS DOUBLE)
         WHEN json_type(elem, '$.value') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(elem, '$.value'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN TRY_CAST(trim(json_extract_string(elem, '$.value')) AS DOUBLE)
    END AS sensor_value,
    json_extract_string(elem, '$.unit') AS sensor_unit,
    source_file
  FROM iot_first_elements
),
erp_checked AS (
  SELECT *, CASE
      WHEN length(order_id) > 20 THEN 'order_id' WHEN length(store_id) > 20 THEN 'store_id'
      WHEN length(store_city) > 50 THEN 'store_city' WHEN length(supplier_id) > 25 THEN 'supplier_id'
      WHEN length(supplier_name) > 150 THEN 'supplier_name' WHEN length(supplier_city) > 50 THEN 'supplier_city'
      WHEN length(product_sku) > 50 THEN 'product_sku' WHEN length(category) > 60 THEN 'category'
      WHEN length(order_status) > 30 THEN 'order_status' WHEN length(warehouse_id) > 25 THEN 'warehouse_id'
    END AS over_column, row_number() OVER () AS rec
  FROM purchase_orders
),
erp_bronze AS (
  SELECT order_id, order_date, store_id, store_city, supplier_id, supplier_name, supplier_city, product_sku,
    category, quantity_ordered, quantity_received, unit_cost, total_cost, order_status, expected_delivery,
    actual_delivery, warehouse_id, lead_time_days, is_late, landing_file AS source_file, landed_at, rec,
    CASE lower(trim(order_status)) WHEN 'pending' THEN 1 WHEN 'shipped' THEN 2 WHEN 'delivered' THEN 3
      WHEN 'delayed' THEN 3 ELSE 0 END AS status_rank
  FROM erp_checked WHERE over_column IS NULL
),
erp_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, status_rank DESC, rec DESC) AS rn
    FROM erp_bronze) WHERE rn = 1
),
erp_applied AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS n_versions, row_number() OVER (
      PARTITION BY order_id ORDER BY landed_at, source_file, status_rank,
      order_date NULLS FIRST, store_id NULLS FIRST, store_city NULLS FIRST, supplier_id NULLS FIRST,
      supplier_name NULLS FIRST, supplier_city NULLS FIRST, product_sku NULLS FIRST, category NULLS FIRST,
      quantity_ordered NULLS FIRST, quantity_received NULLS FIRST, unit_cost NULLS FIRST,
      total_cost NULLS FIRST, order_status NULLS FIRST, expected_delivery NULLS FIRST,
      actual_delivery NULLS FIRST, warehouse_id NULLS FIRST, lead_time_days NULLS FIRST,
      is_late NULLS FIRST) AS version_no
  FROM erp_bronze
),
erp_silver AS (
  SELECT f.order_id, f.order_date, f.store_id, f.store_city, f.supplier_id, f.supplier_name, f.supplier_city,
    f.product_sku, f.category, f.quantity_ordered, l.quantity_received, f.unit_cost, f.total_cost,
    l.order_status, f.expected_delivery, l.actual_delivery, f.warehouse_id, f.lead_time_days, l.is_late,
    f.source_file
  FROM erp_applied f JOIN erp_applied l ON f.order_id = l.order_id
  WHERE f.version_no = 1 AND l.version_no = l.n_versions
)
