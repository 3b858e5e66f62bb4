WITH RECURSIVE found (order_id, ids, baskets) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM basket_members
    UNION ALL
    SELECT order_id, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id)
    FROM found JOIN basket_members USING (order_id)
    WHERE baskets >= 5 AND len(ids) < 4 AND product_id > ids[-1]
),
frequent AS (SELECT DISTINCT ids, baskets FROM found WHERE baskets >= 5),
left_out AS (SELECT *, unnest(ids) AS member FROM frequent WHERE len(ids) > 1)
SELECT
    array_to_string(whole.ids, '|') AS product_ids,
    CAST(len(whole.ids) AS INT) AS set_size,
    whole.baskets,
    max(whole.baskets / rest.baskets) AS best_confidence
FROM left_out AS whole
JOIN frequent AS rest ON rest.ids = list_filter(whole.ids, lambda id: id <> member)
GROUP BY whole.ids, whole.baskets
