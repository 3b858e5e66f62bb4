SELECT
    *,
    CAST(year(order_purchase_timestamp) AS INT) AS order_year,
    CAST(month(order_purchase_timestamp) AS INT) AS order_month,
    CAST(isodow(order_purchase_timestamp) - 1 AS INT) AS order_day_of_week,
    CAST(hour(order_purchase_timestamp) AS INT) AS order_hour
FROM (
    SELECT
        row_no, order_id, customer_id,
        @tidy(order_status) AS order_status,
        @timestamp(order_purchase_timestamp) AS order_purchase_timestamp,
        @timestamp(order_approved_at) AS order_approved_at,
        @timestamp(order_delivered_carrier_date) AS order_delivered_carrier_date,
        @timestamp(order_delivered_customer_date) AS order_delivered_customer_date,
        @timestamp(order_estimated_delivery_date) AS order_estimated_delivery_date
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
)
