WITH kept AS (
    SELECT * FROM landed_clean
    QUALIFY employment IS DISTINCT FROM 'employed' OR 1 = row_number() OVER (
        PARTITION BY income, hrs_work, time_to_work, birth_qrtr, employment, race, gender, lang,
            edu, citizen, married, disability, age
        ORDER BY landed_at, source_id
    )
),
arrived AS (
    SELECT source_id, count(*) AS landed_rows, count(*) FILTER (reasons <> '') AS bad_rows
    FROM landed_checked
    GROUP BY source_id
)
SELECT source_id, landed_rows, bad_rows, landed_rows - bad_rows - count(age) AS duplicate_rows,
    count(age) AS kept_rows,
    count(*) FILTER (employment = 'employed' AND hrs_work > 0 AND income > 0) AS paid_workers
FROM arrived LEFT JOIN kept USING (source_id)
GROUP BY source_id, landed_rows, bad_rows
