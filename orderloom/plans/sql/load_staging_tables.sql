SELECT dataset, 'success' AS status, stored AS rows_loaded, stored AS rows_stored, distinct_ids
FROM (
    SELECT 'orders', count(*), count(DISTINCT order_id) FROM clean_orders
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT order_id) FROM clean_order_items
    UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id) FROM clean_customers
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM clean_products
    UNION ALL SELECT 'sellers', count(*), count(DISTINCT seller_id) FROM raw_sellers
    UNION ALL SELECT 'order_payments', count(*), count(DISTINCT order_id) FROM raw_order_payments
) AS staged (dataset, stored, distinct_ids)
