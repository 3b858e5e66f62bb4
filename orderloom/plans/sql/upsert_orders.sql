SELECT
    latest.* EXCLUDE (update_id, changed_at),
    order_estimated_delivery_date,
    if(row_no IS NULL, 'inserted', 'updated') AS action
FROM latest_order_updates AS latest LEFT JOIN first_orders USING (order_id)
UNION ALL
SELECT
    order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    'kept'
FROM first_orders ANTI JOIN latest_order_updates USING (order_id)
