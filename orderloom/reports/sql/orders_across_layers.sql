SELECT
    report_date,
    (SELECT count(*) FROM clean_orders WHERE order_purchase_timestamp::DATE = report_date)
        AS staged_rows,
    count(order_id) AS warehouse_orders,
    count(DISTINCT customer_id) AS known_customers,
    count(order_id) - count(customer_id) AS orders_without_customer,
    coalesce(sum(total_items), 0)::BIGINT AS warehouse_items,
    total_orders AS reported_orders,
    unique_customers AS reported_customers
FROM daily_revenue LEFT JOIN dated_orders ON order_date = report_date
GROUP BY report_date, total_orders, unique_customers
