-- Without the surrogate key, whose values are arbitrary.
SELECT
    customer_id, customer_unique_id,
    customer_zip_code_prefix AS zip_code_prefix, customer_city AS city, customer_state AS state,
    TIMESTAMP '2025-02-01' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
FROM clean_customers
