WITH steps (order_id, rule, earlier, later) AS (
    SELECT order_id, 'approved_before_purchase', order_purchase_timestamp, order_approved_at
    FROM first_orders
    UNION ALL
    SELECT order_id, 'carrier_before_approval', order_approved_at, order_delivered_carrier_date
    FROM first_orders
    UNION ALL
    SELECT
        order_id, 'delivered_before_carrier', order_delivered_carrier_date,
        order_delivered_customer_date
    FROM first_orders
    UNION ALL
    SELECT
        order_id, 'delivered_before_purchase', order_purchase_timestamp,
        order_delivered_customer_date
    FROM first_orders
)
SELECT order_id, rule, (epoch_us(earlier) - epoch_us(later)) // 1000000 AS gap_seconds
FROM steps
WHERE later < earlier
UNION ALL
SELECT order_id, if(delivery_date IS NULL, 'delivered_without_date', 'date_without_delivered'), NULL
FROM first_orders
WHERE (order_status IS NOT DISTINCT FROM 'delivered') = (delivery_date IS NULL)
