WITH traced AS (
    SELECT copy.source_file, origin.source_file AS origin_file,
        copy.row_id <> origin.row_id AS is_copy
    FROM staged_copies AS copy JOIN staged_rows AS origin ON copy.original = origin.row_id
),
top_origins AS (
    SELECT source_file, origin_file AS top_origin_file, count(*) AS n
    FROM traced
    WHERE origin_file <> source_file
    GROUP BY source_file, origin_file
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, origin_file) = 1
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (is_copy) AS copies,
    count(*) FILTER (is_copy AND origin_file = source_file) AS same_file_copies,
    top_origin_file, coalesce(n, 0) AS top_origin_copies
FROM traced LEFT JOIN top_origins USING (source_file)
GROUP BY source_file, top_origin_file, n
