WITH readings (column_name, reading) AS (
    SELECT 'price', @number(price) FROM raw_order_items
    UNION ALL SELECT 'freight_value', @number(freight_value) FROM raw_order_items
    UNION ALL SELECT 'payment_value', @number(payment_value) FROM raw_order_payments
    UNION ALL SELECT 'payment_installments', payment_installments FROM raw_order_payments
    UNION ALL SELECT 'product_weight_g', @number(product_weight_g) FROM raw_products
)
SELECT
    column_name,
    count(reading) AS numeric_rows,
    count(*) FILTER (reading < lowest OR reading > highest) AS violations,
    min(reading) AS min_value,
    max(reading) AS max_value,
    violations = 0 AS passed
FROM (
    VALUES
        ('price', 0, NULL), ('freight_value', 0, NULL), ('payment_value', 0, NULL),
        ('payment_installments', 1, 24), ('product_weight_g', NULL, 40000)
) AS bounds (column_name, lowest, highest)
LEFT JOIN readings USING (column_name)
GROUP BY column_name
