SELECT cohort_month, activity_month, count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue
FROM (SELECT customer_id, total_amount, CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month,
        CAST(min(date_trunc('month', transaction_date)) OVER (PARTITION BY customer_id) AS DATE) AS cohort_month
      FROM pos_silver WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
GROUP BY cohort_month, activity_month
