SELECT c.customer_id, c.full_name, CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_id, c.full_name
ORDER BY revenue DESC, c.customer_id ASC
LIMIT 20
