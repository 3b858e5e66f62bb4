SELECT *, input_rows - output_rows AS dropped_rows
FROM (
    VALUES
        ('orders', true, (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM clean_orders)),
        ('order_items', true,
            (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM clean_order_items)),
        ('customers', true,
            (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM clean_customers)),
        ('products', true,
            (SELECT count(*) FROM raw_products), (SELECT count(*) FROM clean_products)),
        ('sellers', false, (SELECT count(*) FROM raw_sellers), (SELECT count(*) FROM raw_sellers)),
        ('order_payments', false,
            (SELECT count(*) FROM raw_order_payments), (SELECT count(*) FROM raw_order_payments))
) AS counts (dataset, has_cleaner, input_rows, output_rows)
