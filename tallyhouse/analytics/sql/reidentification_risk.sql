SELECT source_id, sum(n)::BIGINT AS persons, count(*) AS classes,
    count(*) FILTER (n = 1) AS unique_persons, sum(if(n < 5, n, 0))::BIGINT AS at_risk_persons,
    max(n) AS largest_class
FROM (
    SELECT source_id, count(*) AS n FROM persons
    GROUP BY source_id, age, gender, race, edu, lang, married, birth_qrtr
)
GROUP BY source_id
