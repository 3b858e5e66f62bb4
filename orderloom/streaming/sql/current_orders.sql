SELECT order_id, update_id, changed_at, customer_id, order_status, order_delivered_customer_date
FROM latest_order_updates
