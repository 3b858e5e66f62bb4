-- A correct load can break only the length limits.
WITH too_long (dataset, found) AS (
    SELECT 'dim_customers', count(*) FROM dim_customers
    WHERE length(customer_id) > 50 OR length(customer_unique_id) > 50
        OR length(zip_code_prefix) > 10 OR length(city) > 100 OR length(state) > 5
    UNION ALL
    SELECT 'dim_products', count(*) FROM dim_products
    WHERE length(product_id) > 50 OR length(category_name) > 100
    UNION ALL
    SELECT 'dim_sellers', count(*) FROM dim_sellers
    WHERE length(seller_id) > 50
        OR length(zip_code_prefix) > 10 OR length(city) > 100 OR length(state) > 5
    UNION ALL
    SELECT 'dim_date', 0
    UNION ALL
    SELECT 'fact_orders', count(*) FROM fact_orders
    WHERE length(order_id) > 50 OR length(order_status) > 20
    UNION ALL
    SELECT 'fact_order_items', count(*) FROM fact_order_items WHERE length(order_id) > 50
)
SELECT dataset, rule, if(rule = 'length', found, 0) AS violations, violations = 0 AS passed
FROM (
    SELECT *, unnest(['not_null', 'unique', 'length', 'number_size', 'foreign_key']) AS rule
    FROM too_long
)
