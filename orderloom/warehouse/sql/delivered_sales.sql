SELECT * FROM order_lines WHERE order_status = 'delivered' AND product_id IS NOT NULL
