SELECT CASE WHEN discount_amount = 0 THEN 'Sem desconto'
            WHEN discount_amount < 50 THEN '<50'
            WHEN discount_amount < 200 THEN '50-199'
            ELSE '>=200' END AS band,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM fact_sales
GROUP BY 1
