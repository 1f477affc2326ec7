SELECT CAST(COUNT(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS null_date_key,
       CAST(COUNT(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS null_customer_key,
       CAST(COUNT(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS null_product_key
FROM fact_sales
