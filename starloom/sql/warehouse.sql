-- The warehouse of one daily load, restated in DuckDB SQL over the source
-- tables (one view per source table).  Surrogate keys of a first build are the
-- rank of the natural key; the fact's sales_key is the line id.
WITH
lines AS (
    SELECT DISTINCT ON (sales_order_detail_id)
        sales_order_id AS order_id, sales_order_detail_id AS order_line, product_id, special_offer_id,
        order_qty AS quantity, unit_price, unit_price_discount
    FROM order_line
),
orders AS (
    SELECT DISTINCT ON (sales_order_id)
        sales_order_id AS order_id, CAST(order_date AS DATE) AS order_day, customer_id, sales_person_id,
        territory_id
    FROM order_head
),
latest_account AS (
    SELECT DISTINCT ON (customer_id) customer_id, person_id, store_id, territory_id, account_number, modified_at
    FROM customer_account
    ORDER BY customer_id, modified_at DESC
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY a.customer_id) AS customer_key, a.customer_id,
           p.first_name, p.last_name, p.first_name || ' ' || p.last_name AS full_name,
           CAST(NULL AS VARCHAR) AS email, DATE '2025-07-01' AS create_date, CAST(NULL AS DATE) AS update_date
    FROM latest_account a LEFT JOIN person p ON p.business_entity_id = a.person_id
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY p.product_id) AS product_key, p.product_id, p.name AS product_name,
           c.name AS category, s.name AS subcategory, CAST(p.product_model_id AS VARCHAR) AS model,
           p.color, p.size,
           CAST(COALESCE(p.standard_cost, 0) AS DECIMAL(12,2)) AS standard_cost,
           CAST(p.list_price AS DECIMAL(12,2)) AS list_price,
           DATE '2025-07-01' AS start_date, CAST(NULL AS DATE) AS end_date
    FROM product p
    LEFT JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
    LEFT JOIN product_category c ON c.product_category_id = s.product_category_id
),
dim_territory AS (
    SELECT row_number() OVER (ORDER BY territory_id) AS territory_key, territory_id,
           name AS territory_name, country_region_code AS country_region, group_name
    FROM (SELECT DISTINCT ON (territory_id) * FROM sales_territory)
),
dim_sales_person AS (
    SELECT row_number() OVER (ORDER BY r.business_entity_id) AS sales_person_key,
           r.business_entity_id AS sales_person_id, p.first_name || ' ' || p.last_name AS full_name,
           t.territory_key, s.hire_date, CAST(COALESCE(r.sales_quota, 0) AS DECIMAL(14,2)) AS quota
    FROM sales_rep r
    LEFT JOIN person p ON p.business_entity_id = r.business_entity_id
    LEFT JOIN staff s ON s.business_entity_id = r.business_entity_id
    LEFT JOIN dim_territory t ON t.territory_id = r.territory_id
),
dim_promotion AS (
    SELECT row_number() OVER (ORDER BY special_offer_id) AS promotion_key, special_offer_id AS promotion_id,
           description AS promotion_name, CAST(COALESCE(discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct,
           CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date
    FROM special_offer
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
           monthname(d) AS month_name, dayname(d) AS weekday_name
    FROM generate_series(DATE '2008-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS g(d)
),
classified AS (
    SELECT l.*, o.order_id IS NOT NULL AS has_order, o.order_day, c.customer_key, t.territory_key,
           sp.sales_person_key, pr.promotion_key, p.product_key, p.standard_cost AS unit_cost,
           CASE WHEN o.order_id IS NULL THEN 'missing_order'
                WHEN p.product_key IS NULL THEN 'missing_product'
                WHEN c.customer_key IS NULL THEN 'missing_customer'
                WHEN o.order_day < DATE '2008-01-01' OR o.order_day > DATE '2025-12-31' THEN 'date_out_of_range'
           END AS reason
    FROM lines l
    LEFT JOIN orders o ON o.order_id = l.order_id
    LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
    LEFT JOIN dim_territory t ON t.territory_id = o.territory_id
    LEFT JOIN dim_sales_person sp ON sp.sales_person_id = o.sales_person_id
    LEFT JOIN dim_product p ON p.product_id = l.product_id
    LEFT JOIN dim_promotion pr ON pr.promotion_id = l.special_offer_id
),
measured AS (
    SELECT *, CAST(unit_price AS DECIMAL(12,2)) AS p, CAST(quantity AS DECIMAL(10,0)) AS q,
           CAST(COALESCE(unit_price_discount, 0) AS DECIMAL(9,4)) AS r
    FROM classified WHERE reason IS NULL
),
fact_sales AS (
    SELECT order_line AS sales_key,
           CAST(year(order_day) * 10000 + month(order_day) * 100 + day(order_day) AS INTEGER) AS date_key,
           customer_key, product_key, territory_key, sales_person_key, promotion_key, order_id, order_line,
           quantity, p AS unit_price,
           CAST(p * q AS DECIMAL(14,2)) AS extended_price,
           CAST(p * q * r AS DECIMAL(14,2)) AS discount_amount,
           CAST(p * q * (1 - r) AS DECIMAL(14,2)) AS total_amount,
           CAST(unit_cost * q AS DECIMAL(14,2)) AS cost_amount,
           CAST(p * q * (1 - r) - unit_cost * q AS DECIMAL(14,2)) AS margin_amount
    FROM measured
),
fact_quarantine AS (
    SELECT order_line, order_id, reason FROM classified WHERE reason IS NOT NULL
),
fact_days AS (
    SELECT *, make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS order_day
    FROM fact_sales
)
