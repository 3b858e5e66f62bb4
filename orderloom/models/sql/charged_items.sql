-- The items that the freight model is fitted to, with its terms.
SELECT
    order_id, order_item_id, seller.state <> buyer.state AS cross_state,
    freight_value, weight_g, volume_cm3
FROM fact_order_items
JOIN fact_orders USING (order_id)
JOIN dim_products USING (product_id)
JOIN dim_sellers AS seller USING (seller_id)
JOIN dim_customers AS buyer USING (customer_id)
WHERE freight_value > 0 AND weight_g > 0 AND weight_g <= 40000 AND volume_cm3 > 0
    AND cross_state IS NOT NULL
