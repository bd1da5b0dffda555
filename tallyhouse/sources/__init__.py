"""I/O for CSV source files, Parquet tables, relational databases and shared scratch storage."""
