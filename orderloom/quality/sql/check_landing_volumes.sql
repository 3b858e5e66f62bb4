WITH arrivals (dataset, landed_date) AS (
    SELECT 'orders', landed_at::DATE FROM raw_orders
    UNION ALL SELECT 'order_items', landed_at::DATE FROM raw_order_items
    UNION ALL SELECT 'order_payments', landed_at::DATE FROM raw_order_payments
    UNION ALL SELECT 'customers', landed_at::DATE FROM raw_customers
),
days AS (
    SELECT
        dataset,
        unnest(generate_series(
            min(landed_date), (SELECT max(landed_date) FROM arrivals), INTERVAL 1 DAY
        ))::DATE AS landed_date
    FROM arrivals
    GROUP BY dataset
),
counts AS (
    SELECT dataset, landed_date, count(arrivals.dataset) AS row_count
    FROM days LEFT JOIN arrivals USING (dataset, landed_date)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN count(*) OVER earlier >= 4 THEN median(row_count) OVER earlier END AS usual_rows,
    CASE
        WHEN usual_rows IS NULL THEN 'new'
        WHEN abs(sqrt(row_count) - sqrt(usual_rows)) <= 1.5 THEN 'normal'
        WHEN 2 * row_count < usual_rows THEN 'low'
        WHEN row_count > 2 * usual_rows THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM counts
WINDOW earlier AS (
    PARTITION BY dataset, isodow(landed_date)
    ORDER BY landed_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
