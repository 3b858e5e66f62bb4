WITH sizes AS (
    SELECT
        count(*) FILTER (landed_at < '2024-01-01') AS older,
        count(*) FILTER (landed_at >= '2024-01-01') AS newer
    FROM raw_order_items SEMI JOIN clean_order_items USING (row_no)
)
SELECT *
FROM (
    SELECT 1, 'append', 'success', older, older FROM sizes
    UNION ALL SELECT 2, 'append', 'success', newer, older + newer FROM sizes
    UNION ALL SELECT 3, 'fail', if(older > 0, 'failed', 'success'), 0, older + newer FROM sizes
    UNION ALL SELECT 4, 'replace', 'success', 0, older + newer FROM sizes
    UNION ALL SELECT 5, 'replace', 'success', newer, if(newer > 0, newer, older) FROM sizes
) AS steps (step_no, write_mode, status, rows_written, rows_stored)
