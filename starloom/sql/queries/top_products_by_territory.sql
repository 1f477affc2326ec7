SELECT country_region, CAST(position AS INTEGER) AS position, product_name, revenue FROM (
    SELECT country_region, product_name, revenue,
           row_number() OVER (PARTITION BY country_region
                              ORDER BY revenue DESC, product_name COLLATE "binary" ASC) AS position
    FROM (SELECT t.country_region, p.product_name, CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue
          FROM fact_sales f
          JOIN dim_territory t ON t.territory_key = f.territory_key
          JOIN dim_product p ON p.product_key = f.product_key
          GROUP BY 1, 2))
WHERE position <= 5
