SELECT * EXCLUDE (source_id, source_file, landed_at) FROM landed_clean
