WITH answers AS (
    FROM (SELECT source_id, employment, race, gender, lang, edu, age_group FROM staged_rows)
    UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (employment, race, gender, lang, edu, age_group)
    )
),
cells AS (SELECT source_id, column_name, category, count(*) AS n FROM answers GROUP BY ALL),
senders AS (SELECT source_id, column_name, count(*) AS row_count FROM answers GROUP BY ALL),
categories AS (SELECT column_name, category, count(*) AS everywhere FROM answers GROUP BY ALL)
SELECT senders.source_id, senders.column_name, row_count, sum(abs(
    coalesce(n, 0) / row_count
    - (everywhere - coalesce(n, 0)) / nullif((SELECT count(*) FROM staged_rows) - row_count, 0)
)) / 2 AS distance
FROM senders
JOIN categories USING (column_name)
LEFT JOIN cells ON cells.source_id = senders.source_id AND cells.column_name = senders.column_name
    AND cells.category IS NOT DISTINCT FROM categories.category
GROUP BY ALL
