SELECT p.promotion_id, p.promotion_name, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue, CAST(SUM(f.discount_amount) AS DECIMAL(38,2)) AS discount
FROM fact_sales f LEFT JOIN dim_promotion p ON p.promotion_key = f.promotion_key
GROUP BY p.promotion_id, p.promotion_name
