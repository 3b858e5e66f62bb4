SELECT
    order_id, payment_sequential, payment_type, payment_installments,
    @amount(payment_value) AS payment_value,
    TIMESTAMP '2025-02-01' AS loaded_at
FROM raw_order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY row_no) = 1
