-- Each reported day's orders, traced from staging through the warehouse to the report.
WITH staged AS (
    SELECT date(order_purchase_timestamp) AS report_date, count(*) AS staged_rows
    FROM raw.orders
    GROUP BY ALL
),
reported AS (
    SELECT full_date AS report_date, order_id, order_key, customer_key
    FROM warehouse.fact_orders
    JOIN warehouse.dim_date ON dim_date.date_key = fact_orders.order_date_key
    LEFT SEMI JOIN metrics.daily_revenue ON daily_revenue.report_date = dim_date.full_date
),
stored AS (
    SELECT
        report_date,
        count(DISTINCT order_key) AS warehouse_orders,
        count(DISTINCT customer_key) AS known_customers,
        count_if(customer_key IS NULL) AS orders_without_customer
    FROM reported
    GROUP BY report_date
),
items AS (
    SELECT report_date, count(DISTINCT item_key) AS warehouse_items
    FROM warehouse.fact_order_items
    JOIN reported USING (order_id)
    GROUP BY report_date
)
SELECT
    report_date,
    coalesce(staged_rows, 0) AS staged_rows,
    coalesce(warehouse_orders, 0) AS warehouse_orders,
    coalesce(known_customers, 0) AS known_customers,
    coalesce(orders_without_customer, 0) AS orders_without_customer,
    coalesce(warehouse_items, 0) AS warehouse_items,
    total_orders AS reported_orders,
    unique_customers AS reported_customers
FROM metrics.daily_revenue
LEFT JOIN staged USING (report_date)
LEFT JOIN stored USING (report_date)
LEFT JOIN items USING (report_date)
