-- Without the surrogate keys. An unknown product or seller has a null id.
SELECT order_id, order_item_id, product.product_id, seller.seller_id, price, freight_value,
    total_value
FROM first_items AS item
LEFT JOIN dim_products AS product ON item.product_id = product.product_id
LEFT JOIN dim_sellers AS seller ON item.seller_id = seller.seller_id
