SELECT d.weekday_name, CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.weekday_name
