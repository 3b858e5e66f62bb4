WITH days AS (
    SELECT
        full_date AS report_date,
        count(order_id) AS total_orders,
        count(*) FILTER (order_status = 'delivered') AS delivered_orders,
        count(*) FILTER (order_status = 'canceled') AS cancelled_orders,
        TRY_CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(14, 2)) AS gross_revenue,
        TRY_CAST(coalesce(sum(total_freight), 0) AS DECIMAL(14, 2)) AS total_freight,
        TRY_CAST(coalesce(sum(total_revenue - total_freight), 0) AS DECIMAL(14, 2)) AS net_revenue,
        sum(total_order_value) * 100 AS cents,
        count(total_order_value) AS valued,
        count(DISTINCT customer_id) AS buyers
    FROM dim_date LEFT JOIN dated_orders ON order_date = full_date
    WHERE full_date >= DATE '2024-12-31' - 90
    GROUP BY full_date
)
SELECT
    * EXCLUDE (cents, valued, buyers),
    TRY_CAST(@rounded_quotient(cents, valued) * 0.01 AS DECIMAL(10, 2)) AS avg_order_value,
    buyers AS unique_customers,
    TIMESTAMP '2025-02-01' AS updated_at
FROM days
