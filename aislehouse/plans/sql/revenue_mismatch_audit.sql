SELECT transaction_id, store_id, transaction_date, total_amount, line_total,
  total_amount - line_total AS difference
FROM pos_silver WHERE abs(total_amount - line_total) > 0.01
