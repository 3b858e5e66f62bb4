WITH children (relation, written_id) AS (
    SELECT 'orders_customers', customer_id FROM raw_orders
    UNION ALL SELECT 'items_orders', order_id FROM raw_order_items
    UNION ALL SELECT 'items_products', product_id FROM raw_order_items
    UNION ALL SELECT 'items_sellers', seller_id FROM raw_order_items
    UNION ALL SELECT 'payments_orders', order_id FROM raw_order_payments
),
parents (relation, parent_id) AS (
    SELECT 'orders_customers', customer_id FROM raw_customers
    UNION SELECT unnest(['items_orders', 'payments_orders']), order_id FROM raw_orders
    UNION SELECT 'items_products', product_id FROM raw_products
    UNION SELECT 'items_sellers', seller_id FROM raw_sellers
)
SELECT children.relation, written_id, min(parent_id) AS parent_id, count(*) AS child_rows
FROM children
JOIN parents ON children.relation = parents.relation AND @tidy(written_id) = @tidy(parent_id)
GROUP BY children.relation, written_id
HAVING count(DISTINCT parent_id) = 1 AND min(parent_id) <> written_id
