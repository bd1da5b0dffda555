SELECT source_file, employment AS employment_before, final_employment AS employment FROM landed_good
