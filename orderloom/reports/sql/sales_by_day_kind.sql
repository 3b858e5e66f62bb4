SELECT
    year,
    quarter,
    if(is_holiday, 'holiday', if(is_weekend, 'weekend', 'workday')) AS day_kind,
    count(DISTINCT full_date) AS day_count,
    count(order_id) AS total_orders,
    @total(total_revenue) AS revenue,
    count(order_id) / count(DISTINCT full_date) AS orders_per_day
FROM dim_date LEFT JOIN dated_orders ON order_date = full_date
GROUP BY ALL
