WITH pairs AS (
    SELECT unnest(['age', 'age', 'age', 'hrs_work', 'hrs_work', 'income']) AS measure_a,
        unnest(['hrs_work', 'income', 'time_to_work', 'income', 'time_to_work', 'time_to_work'])
            AS measure_b,
        unnest([age, age, age, hrs_work, hrs_work, income]) AS a,
        unnest([hrs_work, income, time_to_work, income, time_to_work, time_to_work]) AS b
    FROM stored_persons
    WHERE paid_worker
),
ranked AS (
    SELECT *,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
        (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM pairs
    WHERE a IS NOT NULL AND b IS NOT NULL
    WINDOW by_a AS (PARTITION BY measure_a, measure_b ORDER BY a),
        by_b AS (PARTITION BY measure_a, measure_b ORDER BY b)
)
SELECT measure_a, measure_b, count(a) AS workers,
    nullif(corr(a, b), 'NaN') AS pearson, nullif(corr(rank_a, rank_b), 'NaN') AS spearman
FROM (
    VALUES ('age', 'hrs_work'), ('age', 'income'), ('age', 'time_to_work'),
        ('hrs_work', 'income'), ('hrs_work', 'time_to_work'), ('income', 'time_to_work')
) AS names (measure_a, measure_b)
LEFT JOIN ranked USING (measure_a, measure_b)
GROUP BY ALL
