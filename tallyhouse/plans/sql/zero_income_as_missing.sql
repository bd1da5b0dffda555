SELECT row_id, nullif(income, 0) AS income, if(income = 0, NULL, income_category) AS income_category
FROM staged_scored
QUALIFY employment IS DISTINCT FROM 'employed' OR row_id = min(row_id) OVER (
    PARTITION BY nullif(income, 0), hrs_work, time_to_work, birth_qrtr, employment, race, gender,
        lang, edu, citizen, married, disability, age
)
