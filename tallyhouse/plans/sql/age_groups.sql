SELECT row_id, age, age_group FROM persons
