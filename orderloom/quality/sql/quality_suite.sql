SELECT * EXCLUDE (layer), bool_and(passed) OVER (PARTITION BY dataset) AS dataset_passed
FROM layered_checks
WHERE layer = 'clean'
