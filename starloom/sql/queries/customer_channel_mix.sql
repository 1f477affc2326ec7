SELECT channel, customer_type, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue,
       100 * CAST(SUM(total_amount) AS DOUBLE) / NULLIF(CAST((SELECT SUM(total_amount) FROM fact_sales) AS DOUBLE), 0) AS share_pct
FROM (
    SELECT f.total_amount, CASE WHEN a.store_id IS NULL THEN 'person' ELSE 'store' END AS customer_type,
           CASE WHEN h.online_order_flag THEN 'Online' WHEN h.sales_person_id IS NULL THEN 'Direct' ELSE 'Retail' END AS channel
    FROM fact_sales f
    JOIN (SELECT DISTINCT ON (sales_order_id) * FROM order_head) h ON h.sales_order_id = f.order_id
    JOIN latest_account a ON a.customer_id = h.customer_id
)
GROUP BY channel, customer_type
