SELECT 'US' AS region_a, 'DE' AS region_b,
       CASE WHEN b = 0 THEN NULL ELSE a / b END AS ratio
FROM (
    SELECT MAX(CASE WHEN country_region = 'US' THEN m END) AS a,
           MAX(CASE WHEN country_region = 'DE' THEN m END) AS b
    FROM (SELECT t.country_region, CAST(SUM(f.margin_amount) AS DOUBLE) / COUNT(f.margin_amount) AS m
          FROM fact_sales f JOIN dim_territory t ON t.territory_key = f.territory_key
          GROUP BY t.country_region)
)
