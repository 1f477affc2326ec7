SELECT COALESCE(f.key1, n1.n + row_number() OVER (PARTITION BY f.key1 IS NULL ORDER BY d.product_id))
           AS product_key,
       d.product_id, d.product_name, d.category, d.subcategory, d.standard_cost, d.list_price,
       CASE WHEN f.key1 IS NULL THEN DATE '2025-07-01' ELSE DATE '2021-10-01' END AS start_date,
       CAST(NULL AS DATE) AS end_date
FROM dim_product d
LEFT JOIN (SELECT product_id, row_number() OVER (ORDER BY product_id) AS key1
           FROM product WHERE modified_at < TIMESTAMP '2021-01-01 00:00:00') f ON f.product_id = d.product_id
CROSS JOIN (SELECT COUNT(*) AS n FROM product WHERE modified_at < TIMESTAMP '2021-01-01 00:00:00') n1
