SELECT source_id, source_file, landed_at, raw_age AS age, raw_hrs_work AS hrs_work,
    raw_income AS income, raw_time_to_work AS time_to_work, reasons
FROM landed_checked
WHERE reasons <> ''
