WITH answers AS (SELECT * EXCLUDE (source_id, source_file, landed_at) FROM landed_clean)
SELECT DISTINCT * FROM answers WHERE employment = 'employed'
UNION ALL
SELECT * FROM answers WHERE employment IS DISTINCT FROM 'employed'
