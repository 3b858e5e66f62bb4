WITH counts (dataset, not_null, "unique", length, number_size, foreign_key) AS (
    SELECT
        'orders',
        count(*) FILTER (order_id IS NULL OR customer_id IS NULL),
        count(order_id) - count(DISTINCT order_id),
        count(*) FILTER (length(order_id) > 50 OR length(customer_id) > 50
            OR length(order_status) > 20),
        0,
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers))
    FROM clean_orders
    UNION ALL
    SELECT
        'order_items',
        count(*) FILTER (order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL),
        count(order_item_id || ' ' || order_id) - count(DISTINCT order_item_id || ' ' || order_id),
        count(*) FILTER (length(order_id) > 50 OR length(product_id) > 50
            OR length(seller_id) > 50),
        count(*) FILTER (greatest(abs(price), abs(freight_value)) >= 99999999.995),
        count(*) FILTER (
            product_id NOT IN (SELECT product_id FROM dim_products)
            OR seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_sellers)
        )
    FROM clean_order_items
    UNION ALL
    SELECT
        'customers',
        count(*) - count(customer_id),
        count(customer_id) - count(DISTINCT customer_id),
        count(*) FILTER (
            length(customer_id) > 50 OR length(customer_unique_id) > 50
            OR length(customer_zip_code_prefix) > 10
            OR length(customer_city) > 100 OR length(customer_state) > 5
        ),
        0,
        0
    FROM clean_customers
    UNION ALL
    SELECT
        'products',
        count(*) - count(product_id),
        count(product_id) - count(DISTINCT product_id),
        count(*) FILTER (length(product_id) > 50 OR length(product_category_name) > 100),
        count(*) FILTER (greatest(
            abs(product_weight_g), abs(product_length_cm), abs(product_height_cm),
            abs(product_width_cm)
        ) >= 99999999.995),
        0
    FROM clean_products
    UNION ALL
    SELECT
        'sellers',
        count(*) - count(seller_id),
        count(seller_id) - count(DISTINCT seller_id),
        count(*) FILTER (
            length(seller_id) > 50 OR length(seller_zip_code_prefix) > 10
            OR length(seller_city) > 100 OR length(seller_state) > 5
        ),
        0,
        0
    FROM raw_sellers
    UNION ALL
    SELECT
        'order_payments',
        count(*) FILTER (order_id IS NULL OR payment_sequential IS NULL),
        count(payment_sequential || ' ' || order_id)
            - count(DISTINCT payment_sequential || ' ' || order_id),
        count(*) FILTER (length(order_id) > 50 OR length(payment_type) > 30),
        count(*) FILTER (abs(@number(payment_value)) >= 99999999.995),
        0
    FROM raw_order_payments
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON * EXCLUDE (dataset) INTO NAME rule VALUE violations)
