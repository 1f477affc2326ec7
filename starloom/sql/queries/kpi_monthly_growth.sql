SELECT m.year, m.month, m.revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE 100.0 * CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth_pct
FROM (SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
             CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
      FROM fact_days GROUP BY 1, 2) m
LEFT JOIN (SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
                  CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
           FROM fact_days GROUP BY 1, 2) p
  ON p.year * 12 + p.month + 1 = m.year * 12 + m.month
