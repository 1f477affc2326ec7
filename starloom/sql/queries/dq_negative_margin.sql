SELECT CAST(COUNT(*) FILTER (WHERE margin_amount < 0) AS BIGINT) AS negative_margins FROM fact_sales
