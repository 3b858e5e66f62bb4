SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE product_id IS NOT NULL
