SELECT row_id, gender, employment, hrs_work,
    round(round(percent_rank() OVER peers, 9)::DECIMAL(30, 9), 2)::DOUBLE AS hrs_work_percentile
FROM persons
WINDOW peers AS (PARTITION BY gender, employment ORDER BY hrs_work NULLS FIRST)
