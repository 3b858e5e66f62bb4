WITH slots AS (
    SELECT CAST(range // 24 AS INT) AS order_day_of_week, CAST(range % 24 AS INT) AS order_hour
    FROM range(168)
)
SELECT
    order_day_of_week,
    order_hour,
    count(order_id) AS total_orders,
    count(*) FILTER (order_status = 'canceled') AS cancelled_orders,
    count(order_id) / nullif(sum(count(order_id)) OVER (), 0) AS order_share
FROM slots LEFT JOIN first_orders USING (order_day_of_week, order_hour)
GROUP BY order_day_of_week, order_hour
