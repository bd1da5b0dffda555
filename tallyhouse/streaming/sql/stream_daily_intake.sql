SELECT source_id, collected_at::DATE AS collected_on, count(*) AS row_count,
    count(*) FILTER (income IS NULL) AS income_missing, max(landed_at) AS last_landed_at
FROM landed_text
WHERE collected_at BETWEEN landed_at - INTERVAL 30 DAY AND landed_at
GROUP BY ALL
