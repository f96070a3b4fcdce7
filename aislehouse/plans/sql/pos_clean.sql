SELECT f.transaction_id, upper(f.category) AS category,
  CASE WHEN f.quantity > 0 THEN f.quantity ELSE 0 END AS quantity,
  CASE WHEN f.unit_price > 0 THEN f.unit_price ELSE 0 END AS unit_price,
  CASE WHEN f.discount_pct >= 0 THEN f.discount_pct ELSE 0 END AS discount_pct,
  CASE WHEN upper(f.payment_method) = 'CREDIT CARD' THEN 'CC'
       WHEN upper(f.payment_method) = 'DEBIT CARD' THEN 'DC' ELSE f.payment_method END AS payment_method,
  CASE WHEN regexp_full_match(f.transaction_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(CAST(f.transaction_date AS VARCHAR) || ' ' || f.transaction_time AS TIMESTAMP) END AS transactions_ts,
  f.quantity * f.unit_price - f.quantity * f.unit_price * f.discount_pct / 100 AS line_total,
  f.source_file
FROM pos_bronze f
