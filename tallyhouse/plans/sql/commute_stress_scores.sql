SELECT row_id, commute_stress FROM persons WHERE paid_worker AND time_to_work > 0
