SELECT gender, edu, race, age_group, count(*) < 10 AS suppressed,
    if(suppressed, NULL, count(*)) AS workers,
    if(suppressed, NULL, avg(income)) AS average_income,
    if(suppressed, NULL, 1.645 * stddev_samp(income) / sqrt(count(*))) AS margin_90
FROM stored_persons
WHERE paid_worker
GROUP BY gender, edu, race, age_group
