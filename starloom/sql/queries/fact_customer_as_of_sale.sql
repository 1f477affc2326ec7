, versions AS (
    SELECT DISTINCT a.customer_id, a.modified_at AS valid_from, a.territory_id, p.first_name || ' ' || p.last_name AS full_name
    FROM customer_account a LEFT JOIN person p ON p.business_entity_id = a.person_id
),
ordered AS (SELECT DISTINCT sales_order_id AS order_id, customer_id, order_date FROM order_head)
SELECT f.order_line, f.order_id, o.customer_id, v.valid_from, v.territory_id, v.full_name, f.total_amount
FROM fact_sales f JOIN ordered o USING (order_id)
ASOF LEFT JOIN versions v ON o.customer_id = v.customer_id AND o.order_date >= v.valid_from
