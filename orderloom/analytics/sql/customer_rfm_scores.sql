SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT)
        AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INT) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INT) AS m_score
FROM (
    SELECT
        customer_unique_id,
        CAST(DATE '2024-12-31' - last_order_date AS INT) AS recency_days,
        total_orders AS frequency,
        revenue AS monetary
    FROM customer_lifetime_value
)
