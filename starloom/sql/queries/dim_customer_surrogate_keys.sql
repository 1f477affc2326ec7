SELECT a.customer_id, f.key1,
       COALESCE(f.key1, n1.n + row_number() OVER (PARTITION BY f.key1 IS NULL ORDER BY a.customer_id)) AS key2
FROM latest_account a
LEFT JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS key1
           FROM (SELECT DISTINCT customer_id FROM customer_account
                 WHERE modified_at < TIMESTAMP '2021-10-01 00:00:00')) f ON f.customer_id = a.customer_id
CROSS JOIN (SELECT COUNT(DISTINCT customer_id) AS n FROM customer_account
            WHERE modified_at < TIMESTAMP '2021-10-01 00:00:00') n1
