SELECT file_path, source_id, received_at, strlen(file_text) AS byte_count,
    sha256(file_text) AS sha256,
    nullif(first(file_path) OVER (PARTITION BY file_text ORDER BY received_at, file_path), file_path)
        AS copy_of
FROM source_files
