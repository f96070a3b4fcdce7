WITH sales AS (
  SELECT store_id, store_name, category, sum(line_total) AS revenue FROM pos_silver GROUP BY ALL),
costs AS (
  SELECT store_id, category, avg(total_cost / nullif(quantity_received, 0)) AS per_item_cost FROM erp_silver GROUP BY ALL),
matched AS (
  SELECT s.*,
    (SELECT count(*) FROM costs c WHERE lower(c.store_id) = lower(s.store_id) AND lower(c.category) = lower(s.category)) AS mart_rows,
    (SELECT count(*) FROM costs c WHERE lower(c.store_id) = lower(s.store_id) AND lower(c.category) = lower(s.category)
       AND per_item_cost IS NULL) AS uncosted_rows
  FROM sales s)
SELECT *, revenue * (mart_rows - 1) AS excess_revenue FROM matched
