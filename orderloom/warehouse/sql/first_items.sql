WITH priced AS (
    SELECT
        row_no, order_id, order_item_id, product_id, seller_id,
        @timestamp(shipping_limit_date) AS shipping_limit,
        CASE WHEN @number(price) IS NULL THEN 0.00 ELSE @amount(price) END AS price,
        CASE WHEN @number(freight_value) IS NULL THEN 0.00 ELSE @amount(freight_value) END
            AS freight_value
    FROM raw_order_items SEMI JOIN clean_order_items USING (row_no)
)
SELECT *, TRY_CAST(price + freight_value AS DECIMAL(10, 2)) AS total_value
FROM priced
WHERE order_item_id IS NOT NULL AND total_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_no) = 1
