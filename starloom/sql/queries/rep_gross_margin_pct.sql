SELECT CASE WHEN SUM(total_amount) = 0 THEN NULL
            ELSE 100.0 * CAST(SUM(margin_amount) AS DOUBLE) / CAST(SUM(total_amount) AS DOUBLE) END AS margin_pct
FROM fact_sales
