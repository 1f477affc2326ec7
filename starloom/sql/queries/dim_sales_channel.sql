SELECT order_id, CASE channel_name WHEN 'Online' THEN 1 WHEN 'Retail' THEN 2 ELSE 3 END AS channel_key, channel_name
FROM (SELECT sales_order_id AS order_id,
             CASE WHEN online_order_flag THEN 'Online' WHEN sales_person_id IS NOT NULL THEN 'Retail'
                  ELSE 'Direct' END AS channel_name
      FROM (SELECT DISTINCT ON (sales_order_id) * FROM order_head))
