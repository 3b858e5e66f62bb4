WITH days AS (
    SELECT CAST(unnest(generate_series(
        min(least(order_date, delivery_date)), max(greatest(order_date, delivery_date)),
        INTERVAL 1 DAY
    )) AS DATE) AS full_date
    FROM first_orders
)
SELECT
    CAST(strftime(full_date, '%Y%m%d') AS INT) AS date_key,
    full_date,
    CAST(year(full_date) AS INT) AS year,
    CAST(quarter(full_date) AS INT) AS quarter,
    CAST(month(full_date) AS INT) AS month,
    monthname(full_date) AS month_name,
    CAST(week(full_date) AS INT) AS week,
    CAST(day(full_date) AS INT) AS day_of_month,
    CAST(isodow(full_date) - 1 AS INT) AS day_of_week,
    dayname(full_date) AS day_name,
    isodow(full_date) > 5 AS is_weekend,
    full_date IN (SELECT holiday_date FROM holidays) AS is_holiday
FROM days
