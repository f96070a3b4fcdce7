SELECT order_id, supplier_id, product_sku, quantity_ordered, quantity_received,
  quantity_ordered - quantity_received AS shortfall, (quantity_ordered - quantity_received) * unit_cost AS shortfall_value
FROM erp_latest WHERE quantity_received IS NOT NULL AND quantity_received < quantity_ordered
