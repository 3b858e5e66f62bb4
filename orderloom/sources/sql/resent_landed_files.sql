SELECT file_id, dataset, min(file_id) OVER (PARTITION BY dataset, content) AS first_file_id
FROM landed_files
WHERE content <> ''
QUALIFY file_id > first_file_id
