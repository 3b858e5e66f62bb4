SELECT
    order_id, update_id, changed_at, customer_id,
    @tidy(order_status) AS order_status,
    @timestamp(order_purchase_timestamp) AS order_purchase_timestamp,
    @timestamp(order_approved_at) AS order_approved_at,
    @timestamp(order_delivered_carrier_date) AS order_delivered_carrier_date,
    @timestamp(order_delivered_customer_date) AS order_delivered_customer_date
FROM order_updates
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC) = 1
