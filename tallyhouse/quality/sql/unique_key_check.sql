SELECT 'fact_population' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value,
    count(*) AS occurrences
FROM (SELECT id FROM prior_fact UNION ALL SELECT id FROM pending_facts)
GROUP BY id
HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT dim_table, dim_table[5:] || '_text', label, 2
FROM prior_labels SEMI JOIN label_usage USING (dim_table, label)
