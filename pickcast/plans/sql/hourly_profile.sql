SELECT * EXCLUDE (lines), lines / nullif(sum(lines) OVER weekday, 0) AS hour_share,
       row_number() OVER (weekday ORDER BY lines DESC, work_hour) = 1 AS is_peak
FROM (SELECT warehouse_id, equipment, (dayofweek(work_date) + 1)::INT AS day_of_week, work_hour,
             count(*) AS day_count, avg(line_count) AS mean_lines, sum(line_count) AS lines
      FROM hourly_history GROUP BY ALL)
WINDOW weekday AS (PARTITION BY warehouse_id, equipment, day_of_week)
