SELECT CAST(COUNT(DISTINCT customer_key) AS BIGINT) AS active_customers
FROM fact_days
WHERE order_day >= (SELECT CAST(MAX(order_day) - INTERVAL 12 MONTH AS DATE) FROM fact_days)
