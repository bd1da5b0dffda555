SELECT gender, edu, race, age_group,
    round(round(avg(commute_stress), 9)::DECIMAL(30, 9), 2)::DOUBLE AS average_commute_stress
FROM persons
WHERE paid_worker AND time_to_work > 0
GROUP BY ALL
