SELECT 'dim_date' AS table_name, 'date_key' AS column_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL
        GROUP BY 1 HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'dim_customer', 'customer_key', (SELECT COUNT(*) FROM (SELECT customer_key FROM dim_customer
        WHERE customer_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_customer', 'customer_id', (SELECT COUNT(*) FROM (SELECT customer_id FROM dim_customer
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_product', 'product_key', (SELECT COUNT(*) FROM (SELECT product_key FROM dim_product
        WHERE product_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_product', 'product_id', (SELECT COUNT(*) FROM (SELECT product_id FROM dim_product
        WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_territory', 'territory_key', (SELECT COUNT(*) FROM (SELECT territory_key FROM dim_territory
        WHERE territory_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_territory', 'territory_id', (SELECT COUNT(*) FROM (SELECT territory_id FROM dim_territory
        WHERE territory_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_sales_person', 'sales_person_key', (SELECT COUNT(*) FROM (SELECT sales_person_key
        FROM dim_sales_person WHERE sales_person_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_sales_person', 'sales_person_id', (SELECT COUNT(*) FROM (SELECT sales_person_id
        FROM dim_sales_person WHERE sales_person_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_promotion', 'promotion_key', (SELECT COUNT(*) FROM (SELECT promotion_key FROM dim_promotion
        WHERE promotion_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'dim_promotion', 'promotion_id', (SELECT COUNT(*) FROM (SELECT promotion_id FROM dim_promotion
        WHERE promotion_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'fact_sales', 'sales_key', (SELECT COUNT(*) FROM (SELECT sales_key FROM fact_sales
        WHERE sales_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'fact_sales', 'order_line', (SELECT COUNT(*) FROM (SELECT order_line FROM fact_sales
        WHERE order_line IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
