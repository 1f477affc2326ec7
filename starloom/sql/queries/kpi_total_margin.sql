SELECT CAST(SUM(margin_amount) AS DECIMAL(38,2)) AS margin FROM fact_sales
