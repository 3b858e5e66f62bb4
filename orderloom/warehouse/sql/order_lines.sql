SELECT
    order_id, order_item_id, order_month, order_date, order_status,
    product_id, category_name, seller_id, state AS seller_state, customer_unique_id, customer_state,
    price, freight_value, total_value, delivery_days, is_delivered_on_time
FROM fact_order_items
JOIN dated_orders USING (order_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_sellers USING (seller_id)
