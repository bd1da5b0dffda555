SELECT row_id, income, income_category FROM persons
