SELECT
    order_month,
    coalesce(past.state, 'NONE') AS state,
    count(*) AS total_orders,
    @total(total_revenue) AS revenue,
    count(*) FILTER (past.version_no > 0 AND past.state IS DISTINCT FROM today.state)
        AS moved_orders
FROM first_orders AS placed
JOIN fact_orders USING (order_id)
LEFT JOIN dim_customers_history AS past
    ON past.customer_id = placed.customer_id
    AND coalesce(past.valid_from, '-infinity') <= order_purchase_timestamp
    AND coalesce(past.valid_to, 'infinity') > order_purchase_timestamp
LEFT JOIN dim_customers_history AS today ON today.customer_id = placed.customer_id
    AND today.is_current
WHERE placed.order_status = 'delivered' AND order_date IS NOT NULL
GROUP BY 1, 2
