SELECT warehouse_id, upper(equipment) AS equipment, c.*, sum(line_count)::BIGINT AS line_count
FROM hourly_lines JOIN normal_days c USING (work_date)
WHERE warehouse_id IS NOT NULL AND equipment IS NOT NULL AND line_count IS NOT NULL
GROUP BY ALL
