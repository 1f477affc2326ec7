SELECT CAST(date_key // 10000 AS INTEGER) AS order_year, CAST(COUNT(*) AS BIGINT) AS row_count
FROM fact_sales GROUP BY 1
