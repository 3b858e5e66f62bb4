SELECT
    order_month,
    count(*) AS total_orders,
    count(*) - count(customer_id) AS orders_without_customer,
    CAST(sum(total_items) AS BIGINT) AS total_items,
    @total(total_revenue) AS total_revenue
FROM dated_orders
GROUP BY order_month
