WITH judged AS (
    SELECT
        order_id, order_item_id, product_id, price,
        median(CAST(price AS DECIMAL(11, 3))) OVER (PARTITION BY product_id) AS median_price
    FROM fact_order_items
    WHERE product_id IS NOT NULL AND price > 0
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 5
)
SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM judged
WHERE price >= 3 * median_price OR 3 * price <= median_price
