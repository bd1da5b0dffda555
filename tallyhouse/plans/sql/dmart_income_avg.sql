SELECT gender, edu, race, age_group,
    round(round(avg(income), 9)::DECIMAL(30, 9), 0)::DOUBLE AS average_income
FROM persons
WHERE paid_worker
GROUP BY ALL
