SELECT l.sales_order_detail_id AS order_line, l.sales_order_id AS order_id, o.order_date, l.modified_at,
       CAST(floor(date_diff('microsecond', o.order_date, l.modified_at) / 86400000000) AS INTEGER) AS days_late
FROM (SELECT DISTINCT ON (sales_order_detail_id) * FROM order_line) l
JOIN (SELECT DISTINCT ON (sales_order_id) * FROM order_head) o ON o.sales_order_id = l.sales_order_id
WHERE date_diff('microsecond', o.order_date, l.modified_at) > 14 * 86400000000
