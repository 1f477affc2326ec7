SELECT CAST(SUM(t) AS DOUBLE) / COUNT(t) AS avg_ticket
FROM (SELECT SUM(total_amount) AS t FROM fact_sales GROUP BY order_id)
