SELECT order_line, order_id, total_amount, margin_amount,
       100.0 * CAST(margin_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) AS margin_pct
FROM fact_sales
WHERE total_amount <> 0
  AND CASE WHEN total_amount > 0 THEN margin_amount * 100 < total_amount * -30
           ELSE margin_amount * 100 > total_amount * -30 END
