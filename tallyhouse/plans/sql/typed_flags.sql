SELECT source_file, citizen, married, disability FROM landed_clean
