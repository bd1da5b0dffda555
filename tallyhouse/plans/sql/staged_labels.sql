SELECT dim_table, label FROM label_usage WHERE label IS NOT NULL
