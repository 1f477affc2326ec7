SELECT v.customer_id, v.modified_at AS valid_from,
       lead(v.modified_at) OVER (PARTITION BY v.customer_id ORDER BY v.modified_at) AS valid_to,
       lead(v.modified_at) OVER (PARTITION BY v.customer_id ORDER BY v.modified_at) IS NULL AS is_current,
       v.person_id, v.territory_id, p.first_name || ' ' || p.last_name AS full_name
FROM (SELECT DISTINCT ON (customer_id, modified_at) customer_id, modified_at, person_id, territory_id
      FROM customer_account) v
LEFT JOIN person p ON p.business_entity_id = v.person_id
