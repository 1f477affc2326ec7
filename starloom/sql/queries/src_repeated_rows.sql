SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(row_count - distinct_rows AS BIGINT) AS repeats
FROM (
    SELECT 'order_line' AS table_name, (SELECT COUNT(*) FROM order_line) AS row_count,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_line)) AS distinct_rows
    UNION ALL SELECT 'order_head', (SELECT COUNT(*) FROM order_head),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_head))
    UNION ALL SELECT 'customer_account', (SELECT COUNT(*) FROM customer_account),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_account))
    UNION ALL SELECT 'person', (SELECT COUNT(*) FROM person), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM person))
    UNION ALL SELECT 'product', (SELECT COUNT(*) FROM product),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product))
    UNION ALL SELECT 'product_subcategory', (SELECT COUNT(*) FROM product_subcategory),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_subcategory))
    UNION ALL SELECT 'product_category', (SELECT COUNT(*) FROM product_category),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category))
    UNION ALL SELECT 'sales_territory', (SELECT COUNT(*) FROM sales_territory),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_territory))
    UNION ALL SELECT 'sales_rep', (SELECT COUNT(*) FROM sales_rep),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_rep))
    UNION ALL SELECT 'staff', (SELECT COUNT(*) FROM staff), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff))
    UNION ALL SELECT 'special_offer', (SELECT COUNT(*) FROM special_offer),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM special_offer))
)
