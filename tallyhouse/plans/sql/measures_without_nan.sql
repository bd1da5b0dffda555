SELECT row_id, income, hrs_work, time_to_work FROM staged_rows
