SELECT source_file, time_to_work_number AS time_to_work_before, final_commute AS time_to_work
FROM landed_good
