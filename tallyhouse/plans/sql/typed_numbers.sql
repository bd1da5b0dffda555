SELECT source_file, income_number AS income, hrs_work_number AS hrs_work,
    time_to_work_number AS time_to_work, trunc(age_number)::BIGINT AS age
FROM landed_good
