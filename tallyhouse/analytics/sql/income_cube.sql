SELECT grouping(gender, edu, race, age_group)::INTEGER AS rolled_up, gender, edu, race, age_group,
    count(*) AS workers, avg(income) AS average_income, avg(hrs_work) AS average_hours
FROM stored_persons
WHERE paid_worker
GROUP BY CUBE (gender, edu, race, age_group)
HAVING count(*) > 0
