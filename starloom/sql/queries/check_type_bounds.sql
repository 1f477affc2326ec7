SELECT table_name, column_name, CAST("limit" AS DECIMAL(20,0)) AS "limit", CAST(violations AS BIGINT) AS violations
FROM (
    SELECT 'dim_date' AS table_name, 'month_name' AS column_name, 20 AS "limit",
           COUNT(*) FILTER (WHERE length(month_name) > 20) AS violations FROM dim_date
    UNION ALL SELECT 'dim_date', 'weekday_name', 20, COUNT(*) FILTER (WHERE length(weekday_name) > 20) FROM dim_date
    UNION ALL SELECT 'dim_customer', 'first_name', 50, COUNT(*) FILTER (WHERE length(first_name) > 50)
              FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'last_name', 50, COUNT(*) FILTER (WHERE length(last_name) > 50) FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'full_name', 120, COUNT(*) FILTER (WHERE length(full_name) > 120)
              FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'email', 120, COUNT(*) FILTER (WHERE length(email) > 120) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_name', 120, COUNT(*) FILTER (WHERE length(product_name) > 120)
              FROM dim_product
    UNION ALL SELECT 'dim_product', 'category', 80, COUNT(*) FILTER (WHERE length(category) > 80) FROM dim_product
    UNION ALL SELECT 'dim_product', 'subcategory', 80, COUNT(*) FILTER (WHERE length(subcategory) > 80)
              FROM dim_product
    UNION ALL SELECT 'dim_product', 'model', 80, COUNT(*) FILTER (WHERE length(model) > 80) FROM dim_product
    UNION ALL SELECT 'dim_product', 'color', 30, COUNT(*) FILTER (WHERE length(color) > 30) FROM dim_product
    UNION ALL SELECT 'dim_product', 'size', 20, COUNT(*) FILTER (WHERE length(size) > 20) FROM dim_product
    UNION ALL SELECT 'dim_product', 'standard_cost', 10000000000,
              COUNT(*) FILTER (WHERE abs(standard_cost) >= 10000000000) FROM dim_product
    UNION ALL SELECT 'dim_product', 'list_price', 10000000000,
              COUNT(*) FILTER (WHERE abs(list_price) >= 10000000000) FROM dim_product
    UNION ALL SELECT 'dim_territory', 'territory_name', 80, COUNT(*) FILTER (WHERE length(territory_name) > 80)
              FROM dim_territory
    UNION ALL SELECT 'dim_territory', 'country_region', 80, COUNT(*) FILTER (WHERE length(country_region) > 80)
              FROM dim_territory
    UNION ALL SELECT 'dim_territory', 'group_name', 80, COUNT(*) FILTER (WHERE length(group_name) > 80)
              FROM dim_territory
    UNION ALL SELECT 'dim_sales_person', 'full_name', 120, COUNT(*) FILTER (WHERE length(full_name) > 120)
              FROM dim_sales_person
    UNION ALL SELECT 'dim_sales_person', 'quota', 1000000000000,
              COUNT(*) FILTER (WHERE abs(quota) >= 1000000000000) FROM dim_sales_person
    UNION ALL SELECT 'dim_promotion', 'promotion_name', 120, COUNT(*) FILTER (WHERE length(promotion_name) > 120)
              FROM dim_promotion
    UNION ALL SELECT 'dim_promotion', 'discount_pct', 1000, COUNT(*) FILTER (WHERE abs(discount_pct) >= 1000)
              FROM dim_promotion
    UNION ALL SELECT 'fact_sales', 'unit_price', 10000000000,
              COUNT(*) FILTER (WHERE abs(unit_price) >= 10000000000) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'extended_price', 1000000000000,
              COUNT(*) FILTER (WHERE abs(extended_price) >= 1000000000000) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'discount_amount', 1000000000000,
              COUNT(*) FILTER (WHERE abs(discount_amount) >= 1000000000000) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'total_amount', 1000000000000,
              COUNT(*) FILTER (WHERE abs(total_amount) >= 1000000000000) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'cost_amount', 1000000000000,
              COUNT(*) FILTER (WHERE abs(cost_amount) >= 1000000000000) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'margin_amount', 1000000000000,
              COUNT(*) FILTER (WHERE abs(margin_amount) >= 1000000000000) FROM fact_sales
)
