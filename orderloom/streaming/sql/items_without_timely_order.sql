WITH arrivals AS (SELECT order_id, landed_at FROM raw_orders SEMI JOIN clean_orders USING (row_no))
SELECT row_no, order_id, landed_at
FROM raw_order_items AS item SEMI JOIN clean_order_items USING (row_no)
WHERE NOT EXISTS (
    SELECT 1 FROM arrivals
    WHERE order_id = item.order_id
        AND landed_at BETWEEN item.landed_at - INTERVAL 720 HOURS
            AND item.landed_at + INTERVAL 720 HOURS
)
