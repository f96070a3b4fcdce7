SELECT supplier_id, count(*) AS orders, count(is_late) AS delivered,
  count(*) FILTER (WHERE is_late) AS late,
  count(*) FILTER (WHERE is_late) / nullif(count(is_late), 0) AS late_rate,
  avg(lead_time_days) AS avg_lead_time_days,
  sum(quantity_received) FILTER (WHERE is_late IS NOT NULL AND quantity_ordered IS NOT NULL)
    / nullif(sum(quantity_ordered) FILTER (WHERE is_late IS NOT NULL AND quantity_received IS NOT NULL), 0) AS fill_rate
FROM erp_latest GROUP BY supplier_id
