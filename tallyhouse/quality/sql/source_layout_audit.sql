WITH files AS (
    SELECT file_path, header, [
        'income', 'employment', 'hrs_work', 'race', 'age', 'gender', 'citizen', 'time_to_work',
        'lang', 'married', 'edu', 'disability', 'birth_qrtr'
    ] AS form
    FROM source_files LEFT JOIN file_headers USING (file_path)
)
SELECT file_path,
    CASE WHEN file_path LIKE '%/%' OR file_path NOT LIKE '%.csv' THEN 'ignored'
        WHEN header IS NULL THEN 'empty'
        WHEN header = form THEN 'usual'
        WHEN list_sort(header) = list_sort(form) THEN 'reordered'
        ELSE 'different' END AS status,
    CASE WHEN header IS NOT NULL THEN coalesce(
        list_aggr(list_sort(list_filter(form, lambda x: x NOT IN header)), 'string_agg', ','), ''
    ) END AS missing_columns,
    CASE WHEN header IS NOT NULL THEN coalesce(
        list_aggr(list_sort(list_filter(header, lambda x: x NOT IN form)), 'string_agg', ','), ''
    ) END AS extra_columns,
    count(fields) AS records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records
FROM files LEFT JOIN (FROM file_records WHERE place > 1) USING (file_path)
GROUP BY file_path, header, form
