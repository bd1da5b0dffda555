WITH counts AS (
    SELECT column_name, answer, count(*) AS n,
        coalesce(answer NOT IN (FROM markers), false) AS filled
    FROM (SELECT * EXCLUDE (source_id, source_file, landed_at, collected_at) FROM landed_persons)
    UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, answer
    UNION ALL
    SELECT unnest([
        'income', 'employment', 'hrs_work', 'race', 'age', 'gender', 'citizen', 'time_to_work',
        'lang', 'married', 'edu', 'disability', 'birth_qrtr'
    ]), NULL, 0, false
)
SELECT column_name,
    sum(if(answer IS NULL, n, 0))::BIGINT AS null_rows,
    sum(if(answer IS NOT NULL AND NOT filled, n, 0))::BIGINT AS marker_rows,
    sum(if(filled, n, 0))::BIGINT AS filled_rows,
    count(*) FILTER (filled) AS distinct_values,
    (max(length(answer)) FILTER (filled))::INTEGER AS max_length,
    first(answer ORDER BY n DESC, answer) FILTER (filled) AS top_value,
    max(if(filled, n, 0)) AS top_rows
FROM counts
GROUP BY column_name
