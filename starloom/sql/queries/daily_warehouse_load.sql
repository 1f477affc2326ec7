SELECT 'dim_date' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer', COUNT(*) FROM dim_customer
UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'dim_territory', COUNT(*) FROM dim_territory
UNION ALL SELECT 'dim_sales_person', COUNT(*) FROM dim_sales_person
UNION ALL SELECT 'dim_promotion', COUNT(*) FROM dim_promotion
UNION ALL SELECT 'fact_sales', COUNT(*) FROM fact_sales
UNION ALL SELECT 'fact_quarantine', COUNT(*) FROM fact_quarantine
