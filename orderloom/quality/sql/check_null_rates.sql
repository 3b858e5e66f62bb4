WITH filled AS (
    UNPIVOT (SELECT 'orders' AS dataset, count(COLUMNS(*)) FROM raw_orders)
        ON * EXCLUDE (dataset, row_no, landed_at)
    UNION ALL UNPIVOT (SELECT 'order_items' AS dataset, count(COLUMNS(*)) FROM raw_order_items)
        ON * EXCLUDE (dataset, row_no, landed_at)
    UNION ALL UNPIVOT (SELECT 'customers' AS dataset, count(COLUMNS(*)) FROM raw_customers)
        ON * EXCLUDE (dataset, row_no, landed_at)
    UNION ALL
    UNPIVOT (SELECT 'order_payments' AS dataset, count(COLUMNS(*)) FROM raw_order_payments)
        ON * EXCLUDE (dataset, row_no, landed_at)
    UNION ALL BY NAME UNPIVOT (SELECT 'products' AS dataset, count(COLUMNS(*)) FROM raw_products)
        ON * EXCLUDE (dataset, row_no)
    UNION ALL BY NAME UNPIVOT (SELECT 'sellers' AS dataset, count(COLUMNS(*)) FROM raw_sellers)
        ON * EXCLUDE (dataset, row_no)
),
counts AS (SELECT dataset, name, row_no AS all_rows, row_no - value AS null_rows FROM filled)
SELECT
    dataset,
    name AS column_name,
    null_rows,
    @percent(null_rows, all_rows) AS null_pct,
    all_rows > 0 AND 20 * null_rows <= all_rows AS passed,
    NULL AS reason
FROM counts
UNION ALL
SELECT 'orders', 'sales_channel', NULL, NULL, false, 'column missing'
