SELECT dim_table, label, id, id AS prior_id FROM prior_labels
UNION ALL
SELECT dim_table, label,
    (SELECT coalesce(max(id), 0) FROM prior_labels WHERE prior_labels.dim_table = new.dim_table)
        + row_number() OVER (PARTITION BY dim_table ORDER BY label),
    NULL
FROM label_usage AS new ANTI JOIN prior_labels USING (dim_table, label)
WHERE label IS NOT NULL
