WITH ranked AS (
    SELECT source_id, income, row_number() OVER (PARTITION BY source_id ORDER BY income) AS place,
        count(*) OVER (PARTITION BY source_id) AS workers
    FROM (SELECT unnest([source_id, NULL]) AS source_id, income FROM persons WHERE paid_worker)
)
SELECT source_id, workers,
    sum((2 * place - workers - 1) * income) / (workers * sum(income)) AS gini,
    sum(income) FILTER (place > workers - (workers + 9) // 10) / sum(income) AS top_tenth_share
FROM ranked
GROUP BY source_id, workers
