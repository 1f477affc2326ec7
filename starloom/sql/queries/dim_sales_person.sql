SELECT * FROM dim_sales_person
