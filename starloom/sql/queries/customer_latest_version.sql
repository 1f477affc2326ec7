SELECT a.customer_id, a.person_id, a.store_id, a.territory_id, a.account_number, a.modified_at,
       CAST(v.versions AS BIGINT) AS versions
FROM latest_account a
JOIN (SELECT customer_id, COUNT(DISTINCT modified_at) AS versions FROM customer_account GROUP BY 1) v
  ON v.customer_id = a.customer_id
