SELECT lower(trim(order_status)) AS status, count(*) AS orders,
  CAST(sum(quantity_ordered) AS BIGINT) AS units_ordered, sum(total_cost) AS total_cost
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, status_rank DESC, rec DESC) AS rn
      FROM erp_bronze WHERE landed_at <= TIMESTAMP '2024-03-01 00:00:00') WHERE rn = 1
GROUP BY lower(trim(order_status))
