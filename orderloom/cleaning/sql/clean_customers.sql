SELECT
    customer_id, row_no, customer_unique_id,
    @zip(customer_zip_code_prefix) AS customer_zip_code_prefix,
    @tidy(customer_city) AS customer_city,
    @tidy(customer_state) AS customer_state
FROM raw_customers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
