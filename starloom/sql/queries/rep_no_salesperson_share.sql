SELECT CAST(COUNT(*) FILTER (WHERE sales_person_key IS NULL) AS BIGINT) AS lines,
       CAST(COUNT(*) AS BIGINT) AS total_lines,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE sales_person_key IS NULL) / COUNT(*) END AS share_pct
FROM fact_sales
