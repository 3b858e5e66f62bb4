SELECT
    'orders' AS dataset, row_no,
    CASE WHEN order_id IS NULL THEN 'null_order_id' ELSE 'null_customer_id' END AS reason,
    CAST(NULL AS BIGINT) AS kept_row_no
FROM raw_orders ANTI JOIN clean_orders USING (row_no)
UNION ALL
SELECT
    'order_items', row_no,
    CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN product_id IS NULL THEN 'null_product_id'
        ELSE 'negative_price'
    END,
    NULL
FROM raw_order_items ANTI JOIN clean_order_items USING (row_no)
UNION ALL
SELECT
    'customers', raw.row_no,
    CASE
        WHEN raw.customer_id IS NULL THEN 'null_customer_id'
        WHEN raw.customer_unique_id IS NULL THEN 'null_customer_unique_id'
        ELSE 'duplicate'
    END,
    CASE WHEN raw.customer_unique_id IS NOT NULL THEN kept.row_no END
FROM raw_customers AS raw LEFT JOIN clean_customers AS kept USING (customer_id)
WHERE raw.row_no IS DISTINCT FROM kept.row_no
UNION ALL
SELECT 'products', raw.row_no, 'duplicate', kept.row_no
FROM raw_products AS raw
JOIN clean_products AS kept ON raw.product_id IS NOT DISTINCT FROM kept.product_id
WHERE raw.row_no <> kept.row_no
