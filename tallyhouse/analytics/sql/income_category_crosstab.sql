SELECT lang, citizen, count(*) AS persons,
    count(*) FILTER (income < 30000) AS very_low,
    count(*) FILTER (income >= 30000 AND income < 50000) AS low,
    count(*) FILTER (income >= 50000 AND income < 100000) AS mid,
    count(*) FILTER (income >= 100000 AND income < 200000) AS high,
    count(*) FILTER (income >= 200000) AS very_high,
    count(*) FILTER (income IS NULL) AS no_income
FROM stored_persons
GROUP BY ALL
