-- The seven standard checks on the 'raw' and on the 'clean' layer.
WITH heads AS (
    SELECT 'raw' AS layer, order_id, customer_id FROM raw_orders
    UNION ALL SELECT 'clean', order_id, customer_id FROM clean_orders
),
items AS (
    SELECT 'raw' AS layer, order_id, product_id, @number(price) AS price FROM raw_order_items
    UNION ALL SELECT 'clean', order_id, product_id, price FROM clean_order_items
),
flags (layer, dataset, check_name, bad) AS (
    SELECT layer, 'orders', 'null_order_id', order_id IS NULL FROM heads
    UNION ALL SELECT layer, 'orders', 'null_customer_id', customer_id IS NULL FROM heads
    UNION ALL
    SELECT layer, 'orders', 'duplicate_order_id',
        row_number() OVER (PARTITION BY layer, order_id) > 1
    FROM heads
    UNION ALL SELECT layer, 'order_items', 'null_order_id', order_id IS NULL FROM items
    UNION ALL SELECT layer, 'order_items', 'null_product_id', product_id IS NULL FROM items
    UNION ALL SELECT layer, 'order_items', 'price_non_negative', price < 0 FROM items
    UNION ALL
    SELECT layer, 'order_items', 'order_items_fk_orders', NOT EXISTS (
        SELECT 1 FROM heads
        WHERE heads.layer = items.layer AND heads.order_id IS NOT DISTINCT FROM items.order_id
    )
    FROM items
),
planned AS (
    SELECT unnest(['raw', 'clean']) AS layer, *
    FROM (
        VALUES
            ('orders', 'null_order_id'), ('orders', 'null_customer_id'),
            ('orders', 'duplicate_order_id'), ('order_items', 'null_order_id'),
            ('order_items', 'null_product_id'), ('order_items', 'price_non_negative'),
            ('order_items', 'order_items_fk_orders')
    ) AS suite (dataset, check_name)
),
counts AS (
    SELECT
        layer, dataset, check_name, count(flags.layer) AS total_rows,
        count(*) FILTER (bad) AS bad_rows
    FROM planned LEFT JOIN flags USING (layer, dataset, check_name)
    GROUP BY ALL
)
SELECT
    *,
    @percent(bad_rows, total_rows) AS bad_pct,
    if(check_name LIKE 'null%', total_rows > 0 AND 20 * bad_rows <= total_rows, bad_rows = 0)
        AS passed
FROM counts
