, items AS (SELECT DISTINCT f.order_id, p.product_id FROM fact_sales f JOIN dim_product p USING (product_key)),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, CAST(COUNT(*) AS BIGINT) AS orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER best AS INTEGER) AS position, other_product_id, orders FROM pairs
WINDOW best AS (PARTITION BY product_id ORDER BY orders DESC, other_product_id) QUALIFY position <= 5
