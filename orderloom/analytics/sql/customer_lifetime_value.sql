WITH purchases AS (
    SELECT
        *,
        row_number() OVER in_time AS nth,
        CAST(order_date - lag(order_date) OVER in_time AS INT) AS pause
    FROM dated_orders
    WHERE customer_id IS NOT NULL
        AND order_date <= DATE '2024-12-31'
        AND order_status IS DISTINCT FROM 'canceled'
    WINDOW in_time AS (PARTITION BY customer_unique_id ORDER BY order_date, order_id)
)
SELECT
    customer_unique_id,
    count(DISTINCT customer_id) AS accounts,
    count(*) AS total_orders,
    @total(total_revenue) AS revenue,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    max(pause) FILTER (nth = 2) AS days_to_second_order,
    max(pause) AS longest_gap_days
FROM purchases
GROUP BY customer_unique_id
