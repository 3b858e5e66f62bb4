WITH products AS (
    SELECT
        order_month AS report_month, category_name, product_id,
        count(*) AS units_sold, @total(total_value) AS revenue
    FROM delivered_sales
    GROUP BY ALL
)
SELECT
    report_month,
    category_name,
    CAST(row_number() OVER (peers ORDER BY revenue DESC, units_sold DESC, product_id) AS INT)
        AS product_rank,
    product_id, units_sold, revenue,
    revenue / nullif(sum(revenue) OVER peers, 0) AS revenue_share
FROM products
WINDOW peers AS (PARTITION BY report_month, category_name)
QUALIFY product_rank <= 3
