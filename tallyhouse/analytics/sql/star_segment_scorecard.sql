SELECT *, CASE WHEN workers > 0 THEN
    rank() OVER (PARTITION BY age_group ORDER BY average_income DESC NULLS LAST)
END::INTEGER AS income_rank
FROM (
    SELECT gender, edu, race, age_group, count(*) AS persons,
        count(*) FILTER (paid_worker) AS workers,
        round(round(avg(income) FILTER (paid_worker), 9)::DECIMAL(30, 9), 0)::DOUBLE
            AS average_income,
        round(round(avg(hrs_work) FILTER (paid_worker), 9)::DECIMAL(30, 9), 1)::DOUBLE
            AS average_hours,
        avg(time_to_work) FILTER (paid_worker AND time_to_work > 0) AS average_commute
    FROM stored_persons
    GROUP BY ALL
)
