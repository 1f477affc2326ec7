SELECT COALESCE(f.key1, n1.n + row_number() OVER (PARTITION BY f.key1 IS NULL ORDER BY a.customer_id))
           AS customer_key,
       a.customer_id, p.first_name, p.last_name, p.first_name || ' ' || p.last_name AS full_name,
       CASE WHEN f.key1 IS NULL THEN DATE '2025-07-01' ELSE DATE '2021-10-01' END AS create_date,
       CASE WHEN f.key1 IS NULL THEN NULL ELSE DATE '2025-07-01' END AS update_date
FROM latest_account a
LEFT JOIN person p ON p.business_entity_id = a.person_id
LEFT JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS key1
           FROM (SELECT DISTINCT customer_id FROM customer_account
                 WHERE modified_at < TIMESTAMP '2021-10-01 00:00:00')) f ON f.customer_id = a.customer_id
CROSS JOIN (SELECT COUNT(DISTINCT customer_id) AS n FROM customer_account
            WHERE modified_at < TIMESTAMP '2021-10-01 00:00:00') n1
