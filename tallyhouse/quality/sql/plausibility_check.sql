SELECT * FROM (
    SELECT row_id, source_id, unnest([
        CASE WHEN age < 0 OR age > 115 THEN 'age_range' END,
        CASE WHEN hrs_work < 0 OR hrs_work > 168 THEN 'hours_range' END,
        CASE WHEN time_to_work < 0 OR time_to_work > 300 THEN 'commute_range' END,
        CASE WHEN age < 16 AND employment = 'employed' THEN 'child_employed' END,
        CASE WHEN age < 16 AND married THEN 'child_married' END
    ]) AS rule_name
    FROM staged_rows
)
WHERE rule_name IS NOT NULL
