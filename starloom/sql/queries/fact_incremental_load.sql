SELECT order_line, order_id, date_key, quantity, total_amount, margin_amount, sales_key FROM fact_sales
