SELECT 'line_order' AS check_name, CAST(COUNT(*) AS BIGINT) AS violations FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM order_head o WHERE o.sales_order_id = l.order_id)
UNION ALL SELECT 'line_product', COUNT(*) FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'line_offer', COUNT(*) FROM lines l
WHERE l.special_offer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM special_offer s WHERE s.special_offer_id = l.special_offer_id)
UNION ALL SELECT 'order_customer', COUNT(*) FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM customer_account c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'order_territory', COUNT(*) FROM orders o
WHERE o.territory_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_territory t WHERE t.territory_id = o.territory_id)
UNION ALL SELECT 'account_person', COUNT(*) FROM latest_account a
WHERE a.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person p WHERE p.business_entity_id = a.person_id)
