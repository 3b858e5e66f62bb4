-- Who is scored for a repeat purchase, and what they really did.
SELECT
    customer_unique_id,
    count(*) FILTER (order_date < '2024-10-01') AS past_orders,
    bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-29') AS ordered_again
FROM dated_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_unique_id
HAVING past_orders > 0
