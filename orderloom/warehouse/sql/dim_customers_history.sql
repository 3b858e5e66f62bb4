WITH saves AS (
    SELECT
        customer_id, customer_unique_id,
        @zip(customer_zip_code_prefix) AS zip_code_prefix,
        @tidy(customer_city) AS city,
        @tidy(customer_state) AS state,
        changed_at AS valid_from
    FROM customer_updates
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT customer_id, customer_unique_id, zip_code_prefix, city, state, NULL FROM dim_customers
),
changes AS (
    SELECT * FROM saves
    QUALIFY [customer_unique_id, zip_code_prefix, city, state] IS DISTINCT FROM
        lag([customer_unique_id, zip_code_prefix, city, state])
        OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_id,
    CAST(row_number() OVER in_time AS INT) AS version_no,
    customer_unique_id, zip_code_prefix, city, state, valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    lead(valid_from) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
