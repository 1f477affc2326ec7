SELECT cohort_month, CAST(date_diff('month', cohort_month, bought) AS INTEGER) AS months_since,
       COUNT(DISTINCT customer_key) AS customers, cohort_size,
       100.0::DOUBLE * COUNT(DISTINCT customer_key) / cohort_size AS retention_pct
FROM (SELECT customer_key, CAST(date_trunc('month', order_day) AS DATE) AS bought FROM fact_days)
JOIN (
    SELECT customer_key, cohort_month, COUNT(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_key, CAST(date_trunc('month', MIN(order_day)) AS DATE) AS cohort_month FROM fact_days GROUP BY customer_key)
) USING (customer_key)
GROUP BY cohort_month, months_since, cohort_size
