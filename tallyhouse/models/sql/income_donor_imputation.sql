WITH matched AS (
    SELECT row_id, coalesce(
        max(if(income > 0, row_id, NULL)) OVER (segment ORDER BY row_id),
        min(if(income > 0, row_id, NULL)) OVER (segment ORDER BY row_id DESC)
    ) AS donor_row_id
    FROM persons
    WHERE employment = 'employed' AND hrs_work > 0
    WINDOW segment AS (PARTITION BY gender, edu, race, age_group)
    QUALIFY income IS NULL
)
SELECT matched.row_id, donor_row_id, donor.income AS imputed_income
FROM matched LEFT JOIN staged_rows AS donor ON donor.row_id = donor_row_id
