SELECT CASE WHEN SUM(total_amount) = 0 THEN NULL
            ELSE 100.0 * CAST(SUM(CASE WHEN promotion_key IS NOT NULL THEN total_amount ELSE 0 END) AS DOUBLE)
                 / CAST(SUM(total_amount) AS DOUBLE) END AS promo_pct
FROM fact_sales
