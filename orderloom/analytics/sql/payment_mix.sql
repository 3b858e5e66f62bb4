WITH mix AS (
    SELECT
        order_month,
        coalesce(@tidy(payment_type), 'unknown') AS payment_type,
        count(*) AS payments,
        count(DISTINCT order_id) AS total_orders,
        @total(payment_value) AS amount,
        avg(payment_installments) FILTER (payment_installments BETWEEN 1 AND 24) AS avg_installments
    FROM stage_payments JOIN dated_orders USING (order_id)
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (avg_installments),
    amount / nullif(sum(amount) OVER (PARTITION BY order_month), 0) AS amount_share,
    avg_installments
FROM mix
