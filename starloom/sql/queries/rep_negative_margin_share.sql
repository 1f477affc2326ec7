SELECT CAST(COUNT(*) FILTER (WHERE margin_amount < 0) AS BIGINT) AS lines,
       CAST(COUNT(*) AS BIGINT) AS total_lines,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE margin_amount < 0) / COUNT(*) END AS share_pct
FROM fact_sales
