, sold AS (
    SELECT f.*, CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
           p.category, p.subcategory, t.country_region
    FROM fact_sales f LEFT JOIN dim_product p USING (product_key) LEFT JOIN dim_territory t USING (territory_key)
)
SELECT CASE WHEN GROUPING(month) = 0 THEN 'month' WHEN GROUPING(year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN GROUPING(subcategory) = 0 THEN 'subcategory' WHEN GROUPING(category) = 0 THEN 'category' ELSE 'all' END AS product_level,
       CASE WHEN GROUPING(country_region) = 0 THEN 'country' ELSE 'all' END AS region_level,
       year, month, category, subcategory, country_region,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(SUM(margin_amount) AS DECIMAL(38,2)) AS margin,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(DISTINCT customer_key) AS BIGINT) AS customers
FROM sold
GROUP BY GROUPING SETS ((), (year), (year, month)), GROUPING SETS ((), (category), (category, subcategory)),
         GROUPING SETS ((), (country_region))
HAVING COUNT(*) > 0
