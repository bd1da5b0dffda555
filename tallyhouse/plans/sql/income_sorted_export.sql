SELECT row_number() OVER (ORDER BY income DESC NULLS LAST, row_id) AS sort_position, row_id, income
FROM persons
