SELECT t.territory_id, t.territory_name, t.country_region, t.group_name,
       CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue, CAST(SUM(f.margin_amount) AS DECIMAL(38,2)) AS margin,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact_sales f LEFT JOIN dim_territory t ON t.territory_key = f.territory_key
GROUP BY t.territory_id, t.territory_name, t.country_region, t.group_name
