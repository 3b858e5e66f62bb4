WITH products AS (
    SELECT product_id, @total(total_value) AS revenue
    FROM delivered_sales GROUP BY ALL HAVING revenue > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS product_rank,
        sum(revenue) OVER best_first AS reached,
        sum(revenue) OVER () AS overall
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    product_id, revenue, product_rank,
    reached / overall AS cumulative_share,
    CASE
        WHEN reached - revenue < 0.80 * overall THEN 'A'
        WHEN reached - revenue < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
