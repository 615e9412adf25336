SELECT warehouse_id, tier_pattern, work_date, sum(line_count)::BIGINT AS line_count, count(*) AS row_count
FROM tier_rows
JOIN (VALUES ('%'), ('FLOW'), ('BIN'), ('PALL'), ('B%'), ('____')) AS patterns (tier_pattern) ON tier ILIKE tier_pattern
GROUP BY ALL
