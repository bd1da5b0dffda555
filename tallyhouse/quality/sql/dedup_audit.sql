WITH answers AS (
    SELECT * EXCLUDE (row_id, source_id, source_file, processed_at) FROM staged_rows
)
SELECT (SELECT count(*) FROM answers) AS rows_before,
    (SELECT count(*) FROM answers) - count(*) AS rows_removed,
    count(*) AS rows_remaining,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM answers)) AS repeats_kept
FROM persons
