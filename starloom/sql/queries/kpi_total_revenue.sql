SELECT CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue FROM fact_sales
