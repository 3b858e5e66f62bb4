-- Without the surrogate key, whose values are arbitrary.
WITH restated AS (SELECT * EXCLUDE (basis) FROM seller_scorecards WHERE basis = 'merged'),
differing AS (SELECT * FROM restated EXCEPT SELECT * FROM seller_performance)
SELECT *, 'unchanged' AS change FROM restated ANTI JOIN differing USING (report_month, seller_id)
UNION ALL
SELECT *, 'updated' FROM differing SEMI JOIN seller_performance USING (report_month, seller_id)
UNION ALL
SELECT *, 'inserted' FROM differing ANTI JOIN seller_performance USING (report_month, seller_id)
UNION ALL
SELECT *, 'stale' FROM seller_performance ANTI JOIN restated USING (report_month, seller_id)
