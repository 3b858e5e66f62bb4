WITH spans AS (
    SELECT
        order_month,
        (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3.6e9 AS approval,
        (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3.6e9 AS handover,
        (epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3.6e9
            AS transit
    FROM first_orders
    WHERE order_date IS NOT NULL
),
stages (order_month, stage, came, took) AS (
    SELECT order_month, 'approval', true, approval FROM spans
    UNION ALL SELECT order_month, 'handover', approval >= 0, handover FROM spans
    UNION ALL SELECT order_month, 'transit', approval >= 0 AND handover >= 0, transit FROM spans
)
SELECT
    order_month,
    stage,
    count(*) FILTER (came) AS entered,
    count(*) FILTER (came AND took >= 0) AS completed,
    completed / nullif(entered, 0) AS completion_rate,
    avg(took) FILTER (came AND took >= 0) AS avg_hours,
    max(took) FILTER (came AND took >= 0) AS max_hours
FROM stages
GROUP BY order_month, stage
