SELECT
    seller_state,
    customer_state,
    count(*) AS total_orders,
    avg(delivery_days) AS avg_days,
    list_sort(list(delivery_days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(delivery_days))[(9 * count(*) + 9) // 10] AS p90_days,
    count(*) FILTER (is_delivered_on_time) / count(*) AS on_time_rate
FROM (
    SELECT DISTINCT order_id, seller_state, customer_state, delivery_days, is_delivered_on_time
    FROM order_lines
    WHERE order_status = 'delivered' AND delivery_days >= 0
)
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
