WITH messages AS (SELECT order_id, @tidy(order_status) AS status, changed_at FROM order_updates),
shipments AS (
    SELECT order_id, min(changed_at) AS shipped_at, shipped_at + INTERVAL 336 HOURS AS deadline
    FROM messages
    WHERE status = 'shipped' AND order_id IS NOT NULL
    GROUP BY order_id
),
followed AS (
    SELECT *, (
        SELECT min(changed_at) FROM messages
        WHERE order_id = shipments.order_id
            AND status IN ('delivered', 'canceled')
            AND changed_at >= shipped_at
    ) AS resolved_at
    FROM shipments
)
SELECT * FROM followed
WHERE deadline < (SELECT max(changed_at) FROM messages) AND coalesce(resolved_at > deadline, true)
