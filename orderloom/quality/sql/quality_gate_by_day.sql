SELECT
    CAST(landed_at AS DATE) AS landed_date,
    count(*) AS total_rows,
    count(*) - count(order_id) AS null_order_ids,
    count(*) - count(customer_id) AS null_customer_ids,
    count(*) - count(@timestamp(order_purchase_timestamp)) AS bad_purchase_times,
    20 * greatest(null_order_ids, null_customer_ids, bad_purchase_times) <= total_rows AS passed,
    if(passed, count(order_id || customer_id), 0) AS published_rows,
    if(passed, 0, total_rows) AS held_rows
FROM raw_orders
GROUP BY landed_date
