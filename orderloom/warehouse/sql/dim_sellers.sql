-- Without the surrogate key, whose values are arbitrary.
SELECT
    seller_id,
    @zip(seller_zip_code_prefix) AS zip_code_prefix,
    @tidy(seller_city) AS city,
    @tidy(seller_state) AS state
FROM raw_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_no) = 1
