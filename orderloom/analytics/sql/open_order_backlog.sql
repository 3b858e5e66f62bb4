WITH tracked AS (
    SELECT * FROM dated_orders
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
        AND (order_status IS DISTINCT FROM 'delivered' OR delivery_date IS NOT NULL)
)
SELECT
    full_date AS report_date,
    count(order_id) AS open_orders,
    @total(total_revenue) AS open_value,
    count(*) FILTER (estimated_date < full_date) AS overdue_orders
FROM dim_date
LEFT JOIN tracked ON order_date <= full_date AND full_date < coalesce(delivery_date, 'infinity')
GROUP BY full_date
