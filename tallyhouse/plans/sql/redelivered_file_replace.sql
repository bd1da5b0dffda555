SELECT * FROM landed_persons QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_file)
