SELECT row_id, edu, age_group, income,
    quantile_disc(income, 0.25) OVER peers AS q1, quantile_disc(income, 0.75) OVER peers AS q3
FROM persons
WHERE paid_worker
WINDOW peers AS (PARTITION BY edu, age_group)
QUALIFY income > q3 + 3 * (q3 - q1) OR income < q1 - 3 * (q3 - q1)
