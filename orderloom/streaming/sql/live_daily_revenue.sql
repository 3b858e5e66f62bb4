SELECT
    order_date AS report_date,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_status = 'delivered') AS delivered_orders,
    count(DISTINCT order_id) FILTER (order_status = 'canceled') AS cancelled_orders,
    TRY_CAST(coalesce(sum(total_value), 0) AS DECIMAL(14, 2)) AS gross_revenue,
    TRY_CAST(coalesce(sum(freight_value), 0) AS DECIMAL(14, 2)) AS total_freight,
    TRY_CAST(coalesce(sum(price), 0) AS DECIMAL(14, 2)) AS net_revenue
FROM first_orders LEFT JOIN first_items USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY order_date
