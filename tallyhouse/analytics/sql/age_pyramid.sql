WITH banded AS (
    SELECT race, gender, least(age // 5 * 5, 85) AS band FROM stored_persons WHERE age >= 0
)
SELECT race, age_from::INTEGER AS age_from,
    count(*) FILTER (band = age_from AND gender = 'female') AS female,
    count(*) FILTER (band = age_from AND gender = 'male') AS male,
    count(*) FILTER (band = age_from) - female - male AS other_gender,
    count(*) FILTER (band <= age_from) / count(*) AS cumulative_share
FROM (SELECT *, unnest(range(0, 90, 5)) AS age_from FROM banded)
GROUP BY race, age_from
