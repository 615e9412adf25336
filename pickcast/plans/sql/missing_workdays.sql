WITH numbered AS (
    SELECT work_date, row_number() OVER (ORDER BY work_date) AS day_no FROM work_calendar
), reported AS (
    SELECT warehouse_id, day_no, lag(day_no) OVER (PARTITION BY warehouse_id ORDER BY day_no) AS previous_no
    FROM daily_lines JOIN numbered USING (work_date) WHERE line_count IS NOT NULL
)
SELECT warehouse_id, f.work_date AS first_date, l.work_date AS last_date, r.day_no - previous_no - 1 AS missing_days
FROM reported r JOIN numbered f ON f.day_no = previous_no + 1 JOIN numbered l ON l.day_no = r.day_no - 1
WHERE r.day_no - previous_no > 1
