SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT source_id) AS sources,
    min(landed_at) AS first_landed_at
FROM landed_text
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (citizen, married, disability, birth_qrtr))
WHERE if(
    column_name = 'birth_qrtr',
    raw_value IN ('jan thru mar', 'apr thru jun', 'jul thru sep', 'oct thru dec'),
    raw_value IN ('yes', 'no')
) IS NOT TRUE
GROUP BY ALL
