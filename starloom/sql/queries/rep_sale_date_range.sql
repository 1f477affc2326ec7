SELECT MIN(order_day) AS first_day, MAX(order_day) AS last_day FROM fact_days
