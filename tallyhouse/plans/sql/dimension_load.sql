SELECT dim_table, label, (row_number() OVER (PARTITION BY dim_table ORDER BY label))::INTEGER AS id
FROM label_usage
WHERE label IS NOT NULL
