SELECT * EXCLUDE (row_id) FROM person_answers
