SELECT row_id, commute_stress, employment_stress FROM staged_scored
