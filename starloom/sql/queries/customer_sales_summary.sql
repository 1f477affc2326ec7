SELECT c.customer_id, CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue, CAST(SUM(f.margin_amount) AS DECIMAL(38,2)) AS margin,
       MIN(f.order_day) AS first_order_date, MAX(f.order_day) AS last_order_date
FROM fact_days f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_id
