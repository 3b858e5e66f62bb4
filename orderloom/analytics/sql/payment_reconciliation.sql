SELECT
    order_id,
    total_order_value AS order_value,
    count(payment_sequential) AS payments,
    @total(payment_value) AS paid,
    CAST(paid - order_value AS DECIMAL(18, 2)) AS difference,
    CASE
        WHEN total_items IS NULL THEN 'no_order'
        WHEN order_value IS NULL THEN 'no_items'
        WHEN payments = 0 THEN 'unpaid'
        WHEN difference > 0.01 THEN 'overpaid'
        WHEN difference < -0.01 THEN 'underpaid'
        ELSE 'matched'
    END AS verdict
FROM fact_orders FULL JOIN stage_payments USING (order_id)
GROUP BY order_id, total_order_value, total_items
