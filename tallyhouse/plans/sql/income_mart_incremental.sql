WITH months AS (
    SELECT DISTINCT date_trunc('month', processed_at)::DATE AS batch_month FROM staged_rows
),
workers AS (
    SELECT original, gender, edu, race, age_group, income,
        date_trunc('month', min(processed_at))::DATE AS first_month
    FROM staged_copies
    WHERE paid_worker
    GROUP BY ALL
)
SELECT batch_month, gender, edu, race, age_group, count(*) AS workers,
    round(round(avg(income), 9)::DECIMAL(30, 9), 0)::DOUBLE AS average_income
FROM workers JOIN months ON first_month <= batch_month
GROUP BY ALL
