-- The order fact's rows that have a purchase date, with their dates and their customer.
SELECT
    fact.*, order_date, order_month, delivery_date, estimated_date,
    customer_unique_id, state AS customer_state
FROM fact_orders AS fact
JOIN first_orders USING (order_id)
LEFT JOIN dim_customers AS account ON fact.customer_id = account.customer_id
WHERE order_date IS NOT NULL
