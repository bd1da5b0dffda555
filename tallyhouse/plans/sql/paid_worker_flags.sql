SELECT row_id, paid_worker FROM persons
