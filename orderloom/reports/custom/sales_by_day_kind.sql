-- Orders and revenue on holidays, weekends and workdays. Key: year, quarter, day_kind.
WITH daily AS (
    SELECT order_date_key AS date_key, count(*) AS orders, sum(total_revenue) AS revenue
    FROM fact_orders
    GROUP BY order_date_key
)
SELECT
    year,
    quarter,
    CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END
        AS day_kind,
    count(*) AS day_count,
    coalesce(sum(orders), 0) AS total_orders,
    try_cast(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue,
    coalesce(sum(orders), 0) / count(*) AS orders_per_day
FROM dim_date
LEFT JOIN daily USING (date_key)
GROUP BY ALL
