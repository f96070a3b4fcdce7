WITH late AS (
  SELECT *, rec IN (SELECT rec FROM pos_first) AS merged FROM pos_bronze
  WHERE landed_at >= CAST(transaction_date AS TIMESTAMP) + INTERVAL 2 DAY)
SELECT store_id, transaction_date, count(*) AS late_lines, count(*) FILTER (merged) AS merged_lines,
  count(DISTINCT CAST(landed_at AS DATE)) FILTER (merged) AS rebuild_days,
  sum(total_amount) FILTER (merged) AS late_revenue, max(landed_at) FILTER (merged) AS last_landed_at
FROM late GROUP BY ALL
