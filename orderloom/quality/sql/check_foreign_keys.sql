WITH links (layer, relation, is_child, id) AS (
    SELECT 'raw', 'orders_customers', true, customer_id FROM raw_orders
    UNION ALL SELECT 'raw', 'orders_customers', false, customer_id FROM raw_customers
    UNION ALL SELECT 'clean', 'orders_customers', true, customer_id FROM clean_orders
    UNION ALL SELECT 'clean', 'orders_customers', false, customer_id FROM clean_customers
    UNION ALL
    SELECT
        'raw', unnest(['items_orders', 'items_products', 'items_sellers']), true,
        unnest([order_id, product_id, seller_id])
    FROM raw_order_items
    UNION ALL
    SELECT
        'clean', unnest(['items_orders', 'items_products', 'items_sellers']), true,
        unnest([order_id, product_id, seller_id])
    FROM clean_order_items
    UNION ALL
    SELECT 'raw', unnest(['items_orders', 'payments_orders']), false, order_id FROM raw_orders
    UNION ALL
    SELECT 'clean', unnest(['items_orders', 'payments_orders']), false, order_id FROM clean_orders
    UNION ALL SELECT 'raw', 'items_products', false, product_id FROM raw_products
    UNION ALL SELECT 'clean', 'items_products', false, product_id FROM clean_products
    UNION ALL SELECT unnest(['raw', 'clean']), 'items_sellers', false, seller_id FROM raw_sellers
    UNION ALL
    SELECT unnest(['raw', 'clean']), 'payments_orders', true, order_id FROM raw_order_payments
),
children AS (
    SELECT *, bool_and(is_child) OVER (PARTITION BY layer, relation, id) AS orphaned
    FROM links
    QUALIFY is_child
),
planned AS (
    SELECT layer, unnest(
        ['orders_customers', 'items_orders', 'items_products', 'items_sellers', 'payments_orders']
    ) AS relation
    FROM (VALUES ('raw'), ('clean')) AS layers (layer)
),
counts AS (
    SELECT layer, relation, count(is_child) AS child_rows,
        count(*) FILTER (orphaned) AS orphan_count
    FROM planned LEFT JOIN children USING (layer, relation)
    GROUP BY ALL
)
SELECT *, @percent(orphan_count, child_rows) AS orphan_pct, orphan_count = 0 AS passed FROM counts
