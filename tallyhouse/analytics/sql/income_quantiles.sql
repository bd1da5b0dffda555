SELECT gender, edu, race, age_group, count(*) AS workers,
    quantile_cont(income, 0.1) AS p10, quantile_cont(income, 0.25) AS p25,
    quantile_cont(income, 0.5) AS p50, quantile_cont(income, 0.75) AS p75,
    quantile_cont(income, 0.9) AS p90
FROM stored_persons
WHERE paid_worker
GROUP BY ALL
