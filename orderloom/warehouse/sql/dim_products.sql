-- Without the surrogate key, whose values are arbitrary.
SELECT
    product_id,
    product_category_name AS category_name,
    TRY_CAST(CAST(product_weight_g AS VARCHAR) AS DECIMAL(10, 2)) AS weight_g,
    TRY_CAST(CAST(product_volume_cm3 AS VARCHAR) AS DECIMAL(12, 2)) AS volume_cm3,
    TRY_CAST(round(product_photos_qty) AS INT) AS photos_qty,
    TIMESTAMP '2025-02-01' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
FROM clean_products
WHERE product_id IS NOT NULL
