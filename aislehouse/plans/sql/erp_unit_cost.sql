SELECT store_id, category, avg(total_cost / nullif(quantity_received, 0)) AS per_item_cost
FROM erp_silver GROUP BY store_id, category
