-- Without the surrogate keys, whose values are arbitrary.
WITH measured AS (
    SELECT
        product_id,
        coalesce(@tidy(product_category_name), 'unknown') AS category_name,
        @number(product_weight_g) AS weight,
        @number(product_length_cm) * @number(product_height_cm) * @number(product_width_cm)
            AS volume,
        @number(product_photos_qty) AS photos
    FROM raw_products_next
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
),
later AS (
    SELECT
        product_id, category_name,
        TRY_CAST(CAST(weight AS VARCHAR) AS DECIMAL(10, 2)) AS weight_g,
        TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(12, 2)) AS volume_cm3,
        TRY_CAST(round(photos) AS INT) AS photos_qty
    FROM measured
),
earlier AS (SELECT product_id, category_name, weight_g, volume_cm3, photos_qty FROM dim_products),
same AS (SELECT * FROM earlier INTERSECT SELECT * FROM later)
SELECT
    *,
    CASE
        WHEN product_id IN (SELECT product_id FROM same) THEN 'unchanged'
        WHEN product_id IN (SELECT product_id FROM earlier) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM later
UNION ALL
SELECT *, 'absent' FROM earlier ANTI JOIN later USING (product_id)
