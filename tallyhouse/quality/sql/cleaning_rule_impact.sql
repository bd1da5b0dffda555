SELECT source_id,
    count(reasons) AS good_rows,
    count(*) FILTER (hrs_work_number > 0 AND employment IS DISTINCT FROM 'employed')
        AS reclassified,
    count(*) FILTER (time_to_work IS NULL AND final_employment = 'employed') AS commute_filled,
    count(*) FILTER (birth_qrtr IS NOT NULL AND quarter_code IS NULL) AS quarter_lost,
    count(reasons) FILTER ((
        citizen IN ('yes', 'no') AND married IN ('yes', 'no') AND disability IN ('yes', 'no')
    ) IS NOT TRUE) AS flag_defaulted,
    count(*) FILTER (age_number <> trunc(age_number)) AS age_truncated
FROM (SELECT DISTINCT source_id FROM landed_persons) LEFT JOIN landed_good USING (source_id)
GROUP BY source_id
