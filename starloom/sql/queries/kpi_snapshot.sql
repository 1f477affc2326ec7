SELECT kpi_name, value FROM (
    SELECT 'total_revenue' AS kpi_name, CAST(SUM(total_amount) AS DOUBLE) AS value FROM fact_sales
    UNION ALL SELECT 'total_margin', CAST(SUM(margin_amount) AS DOUBLE) FROM fact_sales
    UNION ALL SELECT 'avg_ticket', CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0)
              FROM fact_sales
    UNION ALL SELECT 'active_customers', CAST(COUNT(DISTINCT customer_key) AS DOUBLE) FROM fact_days
              WHERE order_day >= (SELECT CAST(MAX(order_day) - INTERVAL 12 MONTH AS DATE) FROM fact_days)
    UNION ALL SELECT 'promo_pct', CASE WHEN SUM(total_amount) = 0 THEN NULL ELSE
              100.0 * CAST(SUM(CASE WHEN promotion_key IS NOT NULL THEN total_amount ELSE 0 END) AS DOUBLE)
              / CAST(SUM(total_amount) AS DOUBLE) END FROM fact_sales
    UNION ALL SELECT 'margin_pct', CASE WHEN SUM(total_amount) = 0 THEN NULL ELSE
              100.0 * CAST(SUM(margin_amount) AS DOUBLE) / CAST(SUM(total_amount) AS DOUBLE) END FROM fact_sales
)
