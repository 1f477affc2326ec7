SELECT 'order_line' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM order_line
UNION ALL SELECT 'order_head', COUNT(*) FROM order_head
UNION ALL SELECT 'customer_account', COUNT(*) FROM customer_account
UNION ALL SELECT 'person', COUNT(*) FROM person
UNION ALL SELECT 'product', COUNT(*) FROM product
UNION ALL SELECT 'product_subcategory', COUNT(*) FROM product_subcategory
UNION ALL SELECT 'product_category', COUNT(*) FROM product_category
UNION ALL SELECT 'sales_territory', COUNT(*) FROM sales_territory
UNION ALL SELECT 'sales_rep', COUNT(*) FROM sales_rep
UNION ALL SELECT 'staff', COUNT(*) FROM staff
UNION ALL SELECT 'special_offer', COUNT(*) FROM special_offer
