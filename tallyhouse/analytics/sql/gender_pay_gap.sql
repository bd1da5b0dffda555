SELECT edu, age_group,
    count(*) FILTER (gender = 'female') AS female_workers,
    count(*) FILTER (gender = 'male') AS male_workers,
    median(income / (52 * hrs_work)) FILTER (gender = 'female') AS female_median,
    median(income / (52 * hrs_work)) FILTER (gender = 'male') AS male_median,
    female_median / male_median AS pay_ratio
FROM stored_persons
WHERE paid_worker AND gender IN ('female', 'male')
GROUP BY edu, age_group
