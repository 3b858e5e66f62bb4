WITH parts AS (
    SELECT
        order_month AS report_month,
        total_value,
        if(order_status = 'delivered', 0, total_value) AS open_value,
        if(order_status = 'delivered' AND product_id IS NULL, total_value, 0) AS no_product,
        if(order_status = 'delivered' AND seller_id IS NULL, total_value, 0) AS no_seller,
        if(customer_unique_id IS NULL, total_value, 0) AS no_customer
    FROM order_lines
)
SELECT
    report_month,
    @total(total_value) AS all_revenue,
    @total(open_value) AS not_delivered,
    @total(no_product) AS unknown_product,
    @total(no_seller) AS unknown_seller,
    @total(no_customer) AS unknown_customer,
    (SELECT @total(gross_revenue) FROM category_performance WHERE report_month = parts.report_month)
        AS category_report,
    (SELECT @total(total_revenue) FROM seller_performance WHERE report_month = parts.report_month)
        AS seller_report,
    (SELECT @total(cohort_revenue) FROM customer_cohort WHERE order_month = parts.report_month)
        AS cohort_report
FROM parts
GROUP BY report_month
