SELECT source_id, date_trunc('month', landed_at)::DATE AS landed_month, count(*) AS row_count,
    count(*) FILTER (delay IS NULL) AS undated_rows,
    count(*) FILTER (delay < 0) AS future_rows,
    count(*) FILTER (delay > 30 * 86400) AS late_rows,
    median(delay) FILTER (delay >= 0) AS median_delay,
    max(delay) FILTER (delay >= 0) AS max_delay
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(collected_at)) / 1e6 AS delay FROM landed_persons)
GROUP BY ALL
