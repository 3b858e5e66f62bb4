SELECT
    coalesce(order_status, 'NONE') AS status_label,
    count(*) AS row_count,
    count(DISTINCT order_id) AS distinct_orders,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase,
    count(*) - count(order_delivered_customer_date) AS undelivered_rows
FROM clean_orders
GROUP BY ALL
