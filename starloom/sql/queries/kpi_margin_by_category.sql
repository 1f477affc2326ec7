SELECT p.category, CAST(SUM(f.margin_amount) AS DOUBLE) / COUNT(f.margin_amount) AS avg_margin
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category
