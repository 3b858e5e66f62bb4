SELECT
    * EXCLUDE (order_month),
    CAST(order_purchase_timestamp AS DATE) AS order_date,
    @month(order_purchase_timestamp) AS order_month,
    CAST(order_delivered_customer_date AS DATE) AS delivery_date,
    CAST(order_estimated_delivery_date AS DATE) AS estimated_date
FROM clean_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
