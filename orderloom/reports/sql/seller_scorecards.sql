-- The scorecard from the orders as 'extracted', and as 'merged' with the change feed.
WITH both_states AS (
    SELECT 'extracted' AS basis, * FROM first_orders
    UNION ALL BY NAME
    SELECT 'merged' AS basis, * FROM upsert_orders
),
sums AS (
    SELECT
        basis,
        @month(order_purchase_timestamp) AS report_month,
        seller_id,
        count(DISTINCT order_id) AS total_orders,
        TRY_CAST(sum(total_value) AS DECIMAL(14, 2)) AS total_revenue,
        100 * sum(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE) AS waited,
        count(order_delivered_customer_date) AS arrived,
        10000 * count(*) FILTER (
            order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE
        ) AS punctual,
        count(*) AS items
    FROM fact_order_items JOIN both_states USING (order_id)
    WHERE order_status = 'delivered' AND report_month IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (waited, arrived, punctual, items),
    TRY_CAST(@rounded_quotient(waited, arrived) * 0.01 AS DECIMAL(6, 2)) AS avg_delivery_days,
    CAST(@rounded_quotient(punctual, items) * 0.0001 AS DECIMAL(6, 4)) AS on_time_rate
FROM sums
