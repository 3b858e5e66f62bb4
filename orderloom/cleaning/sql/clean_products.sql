SELECT *, product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
FROM (
    SELECT
        row_no, product_id,
        coalesce(@tidy(product_category_name), 'unknown') AS product_category_name,
        @number(product_name_lenght) AS product_name_lenght,
        @number(product_description_lenght) AS product_description_lenght,
        @number(product_photos_qty) AS product_photos_qty,
        @number(product_weight_g) AS product_weight_g,
        @number(product_length_cm) AS product_length_cm,
        @number(product_height_cm) AS product_height_cm,
        @number(product_width_cm) AS product_width_cm
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
)
