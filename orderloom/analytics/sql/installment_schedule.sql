WITH terms AS (
    SELECT
        order_month,
        CAST(payment_value * 100 AS BIGINT) AS cents,
        if(payment_installments BETWEEN 1 AND 24, payment_installments, 1) AS term
    FROM stage_payments JOIN dated_orders USING (order_id)
    WHERE payment_value > 0 AND order_status IS DISTINCT FROM 'canceled'
),
parts AS (SELECT *, unnest(range(term)) AS step FROM terms)
SELECT
    order_month,
    CAST(order_month + to_months(CAST(step AS INT)) AS DATE) AS due_month,
    count(*) AS installments,
    CAST(sum(cents // term + if(step = term - 1, cents % term, 0)) * 0.01 AS DECIMAL(18, 2))
        AS amount_due
FROM parts
GROUP BY ALL
