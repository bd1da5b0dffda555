SELECT income, hrs_work, time_to_work, birth_qrtr, employment, race, gender, lang, edu,
    citizen, married, disability, age, count(*) AS estimated_rows
FROM staged_rows
GROUP BY ALL
HAVING 1000 * count(*) >= (SELECT count(*) FROM staged_rows)
