SELECT source_id,
    (row_number() OVER (PARTITION BY source_id ORDER BY stress DESC, row_id))::INTEGER AS place,
    row_id, stress AS commute_stress
FROM (
    SELECT *, round(commute_stress, 9) AS stress FROM persons WHERE paid_worker AND time_to_work > 0
)
QUALIFY place <= 10
