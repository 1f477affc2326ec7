SELECT category, CAST(COUNT(DISTINCT product_name) AS BIGINT) AS names
FROM dim_product
WHERE product_name IN (
    SELECT p.product_name
    FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
    GROUP BY p.product_name
    ORDER BY SUM(f.total_amount) DESC, p.product_name COLLATE "binary" ASC
    LIMIT 10)
GROUP BY category
