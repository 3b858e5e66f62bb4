WITH messages AS (
    SELECT DISTINCT order_id, changed_at, update_id,
        coalesce(@tidy(order_status), 'NONE') AS to_status
    FROM order_updates
    WHERE order_id IS NOT NULL
),
entries AS (
    SELECT * FROM messages
    QUALIFY to_status IS DISTINCT FROM
        lag(to_status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)
),
steps AS (
    SELECT
        lag(to_status) OVER in_time AS from_status,
        to_status,
        (epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER in_time) / 3.6e9 AS took
    FROM entries
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(took) AS avg_hours
FROM steps
WHERE from_status <> to_status
GROUP BY ALL
