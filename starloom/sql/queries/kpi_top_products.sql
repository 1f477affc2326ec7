SELECT p.product_name, CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.product_name
ORDER BY revenue DESC, p.product_name COLLATE "binary" ASC
LIMIT 10
