SELECT *, bool_and(passed) OVER (PARTITION BY layer) AS run_passed
FROM (
    SELECT
        layer, dataset, total_rows,
        CAST(count(*) AS INT) AS checks,
        CAST(count(*) FILTER (NOT passed) AS INT) AS failed_checks,
        coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '')
            AS failed_names,
        bool_and(passed) AS passed
    FROM layered_checks
    GROUP BY layer, dataset, total_rows
)
