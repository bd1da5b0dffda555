SELECT row_id, gender, employment, time_to_work,
    round(round(percent_rank() OVER peers, 9)::DECIMAL(30, 9), 2)::DOUBLE AS commute_time_percentile
FROM persons
WINDOW peers AS (PARTITION BY gender, employment ORDER BY time_to_work NULLS FIRST)
