SELECT
    CAST(landed_at AS DATE) AS landed_date,
    CASE
        WHEN raw.order_id IS NULL THEN 'null_order_id'
        WHEN raw.product_id IS NULL THEN 'null_product_id'
        WHEN total_item_value IS NULL THEN 'negative_price'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count,
    sum(total_item_value) AS item_value
FROM raw_order_items AS raw LEFT JOIN clean_order_items USING (row_no)
GROUP BY ALL
