SELECT *
FROM (
    SELECT
        row_no, order_id, product_id, seller_id,
        NOT EXISTS (SELECT 1 FROM clean_orders WHERE order_id = item.order_id) AS missing_order,
        NOT EXISTS (SELECT 1 FROM raw_products WHERE product_id = item.product_id)
            AS missing_product,
        NOT EXISTS (SELECT 1 FROM raw_sellers WHERE seller_id = item.seller_id) AS missing_seller
    FROM clean_order_items AS item
)
WHERE missing_order OR missing_product OR missing_seller
