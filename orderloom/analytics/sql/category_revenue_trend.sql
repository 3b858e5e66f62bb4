WITH grid AS (
    SELECT category_name, CAST(unnest((
        SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
        FROM delivered_sales
    )) AS DATE) AS order_date
    FROM (SELECT DISTINCT category_name FROM delivered_sales)
),
daily AS (
    SELECT category_name, order_date AS report_date, @total(total_value) AS revenue
    FROM grid LEFT JOIN delivered_sales USING (category_name, order_date)
    GROUP BY ALL
)
SELECT
    *,
    CAST(sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS DECIMAL(18, 2))
        AS revenue_7d,
    CAST(sum(revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS DECIMAL(18, 2))
        AS revenue_28d,
    CAST(sum(revenue) OVER in_month AS DECIMAL(18, 2)) AS month_to_date,
    revenue_28d / nullif(sum(revenue) OVER (
        by_day RANGE BETWEEN INTERVAL 55 DAYS PRECEDING AND INTERVAL 28 DAYS PRECEDING
    ), 0) AS ratio_28d
FROM daily
WINDOW
    by_day AS (PARTITION BY category_name ORDER BY report_date),
    in_month AS (PARTITION BY category_name, @month(report_date) ORDER BY report_date)
