SELECT key_column, orphan_id, count(*) AS fact_rows, min(id) AS first_fact_id
FROM pending_facts
UNPIVOT (orphan_id FOR key_column IN (
    employment_id, race_id, gender_id, lang_id, education_id, birth_qrtr_id
))
WHERE NOT EXISTS (
    FROM prior_labels WHERE dim_table[5:] || '_id' = key_column AND prior_labels.id = orphan_id
)
GROUP BY ALL
