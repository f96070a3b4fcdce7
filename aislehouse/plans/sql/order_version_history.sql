SELECT t.order_id, t.rows, t.versions, t.first_landed, t.last_landed, p.status_path, p.out_of_order
FROM (SELECT order_id, count(*) AS rows,
        count(DISTINCT (order_id, order_date, store_id, store_city, supplier_id, supplier_name, supplier_city,
          product_sku, category, quantity_ordered, quantity_received, unit_cost, total_cost, order_status,
          expected_delivery, actual_delivery, warehouse_id, lead_time_days, is_late)) AS versions,
        min(landed_at) AS first_landed, max(landed_at) AS last_landed
      FROM erp_bronze GROUP BY order_id) t
JOIN (SELECT order_id,
        string_agg(status, '>' ORDER BY pos) FILTER (WHERE pos = 1 OR status IS DISTINCT FROM prev) AS status_path,
        coalesce(bool_or(status_rank > 0 AND status_rank < max_before), false) AS out_of_order
      FROM (SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS pos,
              max(CASE WHEN status_rank > 0 THEN status_rank END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
            FROM (SELECT DISTINCT order_id, landed_at, source_file, status_rank, lower(trim(order_status)) AS status FROM erp_bronze)
            WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, source_file, status_rank, status))
      GROUP BY order_id) p ON t.order_id = p.order_id
