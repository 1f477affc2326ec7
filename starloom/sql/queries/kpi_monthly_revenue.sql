SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact_days
WHERE order_day >= DATE '2025-01-01'
GROUP BY 1, 2
