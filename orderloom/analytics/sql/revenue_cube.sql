SELECT
    coalesce(sale_year, 'ALL') AS order_year,
    coalesce(state, 'ALL') AS customer_state,
    coalesce(category, 'ALL') AS category_name,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS units_sold,
    @total(total_value) AS revenue
FROM (
    SELECT
        strftime(order_date, '%Y') AS sale_year, coalesce(customer_state, 'NONE') AS state,
        category_name AS category, order_id, total_value
    FROM delivered_sales
)
GROUP BY CUBE (sale_year, state, category)
HAVING count(*) > 0
