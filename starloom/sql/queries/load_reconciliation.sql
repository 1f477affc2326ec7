SELECT CAST(year(o.order_day) AS INTEGER) AS year, CAST(month(o.order_day) AS INTEGER) AS month,
       COUNT(*) AS source_rows, COUNT(*) - COUNT(DISTINCT s.sales_order_detail_id) AS repeated_rows,
       COUNT(DISTINCT f.order_line) AS loaded_lines, COUNT(DISTINCT q.order_line) AS rejected_lines,
       CAST(COALESCE(SUM(f.total_amount) FILTER (s.copy = 1), 0) AS DECIMAL(38,2)) AS loaded_amount,
       CAST(COALESCE(SUM(s.total) FILTER (s.copy = 1 AND q.order_line IS NOT NULL), 0) AS DECIMAL(38,2)) AS rejected_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id) AS copy,
           CAST(CAST(unit_price AS DECIMAL(12,2)) * CAST(order_qty AS DECIMAL(10,0))
                * (1 - CAST(COALESCE(unit_price_discount, 0) AS DECIMAL(9,4))) AS DECIMAL(14,2)) AS total
    FROM order_line
) s
LEFT JOIN orders o ON o.order_id = s.sales_order_id
LEFT JOIN fact_sales f ON f.order_line = s.sales_order_detail_id
LEFT JOIN fact_quarantine q ON q.order_line = s.sales_order_detail_id
GROUP BY 1, 2
