SELECT 'dim_date' AS table_name, 'full_date' AS column_name,
       CAST(COUNT(*) FILTER (WHERE full_date IS NULL) AS BIGINT) AS nulls FROM dim_date
UNION ALL SELECT 'dim_date', 'year', COUNT(*) FILTER (WHERE year IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'quarter', COUNT(*) FILTER (WHERE quarter IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'month', COUNT(*) FILTER (WHERE month IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'day', COUNT(*) FILTER (WHERE day IS NULL) FROM dim_date
UNION ALL SELECT 'fact_sales', 'date_key', COUNT(*) FILTER (WHERE date_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'customer_key', COUNT(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'product_key', COUNT(*) FILTER (WHERE product_key IS NULL) FROM fact_sales
