SELECT gender, edu, disability,
    count(*) FILTER (employment = 'employed') AS employed,
    count(*) FILTER (employment = 'unemployed') AS unemployed,
    count(*) FILTER (employment = 'not in labor force') AS inactive,
    count(*) - employed - unemployed - inactive AS unclassified,
    (employed + unemployed) / nullif(employed + unemployed + inactive, 0) AS participation_rate,
    unemployed / nullif(employed + unemployed, 0) AS unemployment_rate
FROM stored_persons
WHERE age >= 16
GROUP BY gender, edu, disability
