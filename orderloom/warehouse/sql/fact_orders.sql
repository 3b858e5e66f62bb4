-- Without the surrogate keys. An unknown customer has a null id.
WITH totals AS (
    SELECT order_id, count(*) AS items, sum(total_value) AS value, sum(freight_value) AS freight
    FROM first_items
    GROUP BY order_id
)
SELECT
    order_id,
    account.customer_id,
    CAST(strftime(order_date, '%Y%m%d') AS INT) AS order_date_key,
    CAST(strftime(delivery_date, '%Y%m%d') AS INT) AS delivery_date_key,
    order_status,
    CAST(coalesce(items, 0) AS INT) AS total_items,
    TRY_CAST(value AS DECIMAL(12, 2)) AS total_revenue,
    TRY_CAST(freight AS DECIMAL(12, 2)) AS total_freight,
    TRY_CAST(value AS DECIMAL(12, 2)) AS total_order_value,
    CAST(delivery_date - order_date AS INT) AS delivery_days,
    delivery_date <= estimated_date AS is_delivered_on_time
FROM first_orders AS placed
LEFT JOIN totals USING (order_id)
LEFT JOIN dim_customers AS account ON placed.customer_id = account.customer_id
