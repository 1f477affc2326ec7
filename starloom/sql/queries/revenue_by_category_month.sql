SELECT p.category, CAST(year(f.order_day) AS INTEGER) AS year, CAST(month(f.order_day) AS INTEGER) AS month,
       CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue, CAST(SUM(f.margin_amount) AS DECIMAL(38,2)) AS margin,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM fact_days f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY 1, 2, 3
