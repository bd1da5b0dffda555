SELECT gender, edu, race, age_group, count(*) AS workers,
    round(round(avg(income), 9)::DECIMAL(30, 9), 0)::DOUBLE AS average_income,
    round(round(avg(hrs_work), 9)::DECIMAL(30, 9), 1)::DOUBLE AS average_hours
FROM persons
WHERE paid_worker
GROUP BY ALL
