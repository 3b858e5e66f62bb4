SELECT
    *,
    price + freight_value AS total_item_value,
    round_even(freight_value / nullif(price + freight_value, 0) * 10000, 0) / 10000 AS freight_ratio
FROM (
    SELECT
        row_no, order_id, order_item_id, product_id, seller_id, shipping_limit_date,
        coalesce(@number(price), 0) AS price,
        coalesce(@number(freight_value), 0) AS freight_value
    FROM raw_order_items
)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0
