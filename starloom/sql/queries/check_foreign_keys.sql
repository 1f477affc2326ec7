SELECT 'fact_sales' AS table_name, 'date_key' AS column_name, CAST(COUNT(*) AS BIGINT) AS violations
FROM fact_sales f WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'fact_sales', 'customer_key', COUNT(*) FROM fact_sales f
WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'fact_sales', 'product_key', COUNT(*) FROM fact_sales f
WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
UNION ALL SELECT 'fact_sales', 'territory_key', COUNT(*) FROM fact_sales f
WHERE f.territory_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_territory d WHERE d.territory_key = f.territory_key)
UNION ALL SELECT 'fact_sales', 'sales_person_key', COUNT(*) FROM fact_sales f
WHERE f.sales_person_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_sales_person d WHERE d.sales_person_key = f.sales_person_key)
UNION ALL SELECT 'fact_sales', 'promotion_key', COUNT(*) FROM fact_sales f
WHERE f.promotion_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_promotion d WHERE d.promotion_key = f.promotion_key)
UNION ALL SELECT 'dim_sales_person', 'territory_key', COUNT(*) FROM dim_sales_person s
WHERE s.territory_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_territory d WHERE d.territory_key = s.territory_key)
