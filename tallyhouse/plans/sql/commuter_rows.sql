SELECT * FROM person_answers
WHERE row_id IN (SELECT row_id FROM persons WHERE paid_worker AND time_to_work > 0)
