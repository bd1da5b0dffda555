SELECT gender, edu, race, age_group,
    count(*) FILTER (side = 'old') AS old_workers,
    count(*) FILTER (side = 'new') AS new_workers,
    avg(income) FILTER (side = 'old') AS old_income,
    avg(income) FILTER (side = 'new') AS new_income,
    new_income / old_income AS income_ratio
FROM (
    SELECT *, 'old' AS side FROM stored_persons
    UNION ALL BY NAME
    SELECT *, 'new' AS side FROM persons
)
WHERE paid_worker
GROUP BY gender, edu, race, age_group
