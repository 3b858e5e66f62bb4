SELECT
    time_bucket(INTERVAL 6 HOURS, landed_at) - to_hours(back) AS window_start,
    count(*) AS total_rows,
    count(*) - count(order_id) AS null_order_ids,
    count(*) - count(customer_id) AS null_customer_ids,
    20 * greatest(null_order_ids, null_customer_ids) > total_rows AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM raw_orders)
GROUP BY window_start
