WITH per_key (dataset, copies, variants) AS (
    SELECT 'orders', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (row_no, landed_at) FROM raw_orders) AS line GROUP BY order_id
    UNION ALL
    SELECT 'order_items', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (row_no, landed_at) FROM raw_order_items) AS line
    GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'order_payments', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (row_no, landed_at) FROM raw_order_payments) AS line
    GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'customers', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (row_no, landed_at) FROM raw_customers) AS line GROUP BY customer_id
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (row_no) FROM raw_products) AS line GROUP BY product_id
    UNION ALL
    SELECT 'sellers', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (row_no) FROM raw_sellers) AS line GROUP BY seller_id
),
counts AS (
    SELECT
        dataset,
        input_rows AS total_rows,
        input_rows - count(copies) AS duplicate_count,
        count(*) FILTER (variants > 1) AS conflicting_keys
    FROM transform_all_datasets LEFT JOIN per_key USING (dataset)
    GROUP BY dataset, input_rows
)
SELECT
    dataset, total_rows, duplicate_count,
    @percent(duplicate_count, total_rows) AS duplicate_pct,
    duplicate_count = 0 AS passed,
    conflicting_keys
FROM counts
