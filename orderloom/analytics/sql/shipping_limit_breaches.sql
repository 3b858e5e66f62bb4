WITH judged AS (
    SELECT
        seller_id,
        (epoch_us(order_delivered_carrier_date) - epoch_us(shipping_limit)) / 3.6e9 AS hours_over,
        delivery_date > estimated_date AS came_late
    FROM first_items JOIN first_orders USING (order_id) JOIN dim_sellers USING (seller_id)
    WHERE hours_over IS NOT NULL
)
SELECT
    seller_id,
    count(*) AS judged_items,
    count(*) FILTER (hours_over > 0) AS breached_items,
    breached_items / judged_items AS breach_rate,
    avg(hours_over) FILTER (hours_over > 0) AS avg_hours_over,
    count(*) FILTER (hours_over > 0 AND came_late) AS breached_and_late
FROM judged
GROUP BY seller_id
