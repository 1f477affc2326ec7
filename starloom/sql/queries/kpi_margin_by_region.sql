SELECT t.country_region, CAST(SUM(f.margin_amount) AS DOUBLE) / COUNT(f.margin_amount) AS avg_margin
FROM fact_sales f JOIN dim_territory t ON t.territory_key = f.territory_key
GROUP BY t.country_region
