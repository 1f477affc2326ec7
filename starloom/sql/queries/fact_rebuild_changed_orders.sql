SELECT f.order_line, f.order_id, f.sales_key, f.date_key, c.customer_id, t.territory_id, s.sales_person_id,
       f.total_amount, f.margin_amount, o.changed
FROM fact_sales f JOIN orders o USING (order_id) LEFT JOIN dim_customer c USING (customer_key)
LEFT JOIN dim_territory t USING (territory_key) LEFT JOIN dim_sales_person s USING (sales_person_key)
