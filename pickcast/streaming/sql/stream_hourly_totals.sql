SELECT warehouse_id, equipment, work_date, work_hour, sum(line_count)::BIGINT AS line_count, count(*) AS row_count,
       count(*) FILTER (loaded_at::DATE - work_date > 2) AS late_rows
FROM slot_lines WHERE work_hour BETWEEN 6 AND 16 GROUP BY ALL
