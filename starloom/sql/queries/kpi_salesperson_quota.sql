SELECT s.full_name, s.quota, CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN s.quota = 0 THEN NULL
            ELSE 100.0 * CAST(SUM(f.total_amount) AS DOUBLE) / CAST(s.quota AS DOUBLE) END AS pct_quota
FROM fact_sales f JOIN dim_sales_person s ON s.sales_person_key = f.sales_person_key
GROUP BY s.full_name, s.quota
