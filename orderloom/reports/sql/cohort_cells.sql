-- Retention for both ways of telling customers apart: by 'account' and by 'person'.
WITH purchases AS (
    SELECT 'account' AS kind, customer_id AS buyer, order_month, total_revenue FROM dated_orders
    UNION ALL
    SELECT 'person', customer_unique_id, order_month, total_revenue FROM dated_orders
),
placed AS (
    SELECT *, min(order_month) OVER (PARTITION BY kind, buyer) AS cohort_month
    FROM purchases
    WHERE buyer IS NOT NULL
),
cells AS (
    SELECT
        kind, cohort_month, order_month,
        (
            SELECT count(DISTINCT buyer) FROM placed AS peer
            WHERE peer.kind = placed.kind AND peer.cohort_month = placed.cohort_month
        ) AS cohort_size,
        count(DISTINCT buyer) AS active_customers,
        count(DISTINCT buyer) * 10000 AS scaled,
        sum(total_revenue) AS spent
    FROM placed
    GROUP BY kind, cohort_month, order_month
)
SELECT
    * EXCLUDE (scaled, spent),
    CAST(@rounded_quotient(scaled, cohort_size) * 0.0001 AS DECIMAL(6, 4)) AS retention_rate,
    TRY_CAST(spent AS DECIMAL(14, 2)) AS cohort_revenue
FROM cells
