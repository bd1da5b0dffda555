SELECT row_id, employment_stress FROM persons WHERE paid_worker AND time_to_work > 0
