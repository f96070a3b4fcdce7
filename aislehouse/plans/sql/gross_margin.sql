SELECT c.store_id, s.store_name, c.category, s.revenue AS total_revenue_generated,
  s.units * c.per_item_cost AS total_cost_generated,
  s.revenue - s.units * c.per_item_cost AS gross_profit_margin,
  (s.revenue - s.units * c.per_item_cost) / nullif(s.revenue, 0) * 100 AS gross_margin_percentage,
  s.units AS number_of_units_sold, s.customers AS unique_customer_id
FROM (SELECT store_id AS store_id, store_name, category AS category, CAST(sum(quantity) AS BIGINT) AS units,
        sum(line_total) AS revenue, count(DISTINCT customer_id) AS customers
      FROM pos_silver GROUP BY ALL) s
JOIN (SELECT store_id AS store_id, category AS category, avg(total_cost / nullif(quantity_received, 0)) AS per_item_cost FROM erp_silver GROUP BY ALL) c
  ON lower(s.store_id) = lower(c.store_id) AND lower(s.category) = lower(c.category)
