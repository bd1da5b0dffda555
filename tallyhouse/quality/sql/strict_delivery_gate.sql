SELECT source_file, landed_at, count(*) AS row_count, count(*) FILTER (reasons <> '') AS bad_rows,
    bad_rows = 0 AS accepted, if(bad_rows = 0, row_count, 0) AS staged_rows
FROM landed_checked
GROUP BY source_file, landed_at
