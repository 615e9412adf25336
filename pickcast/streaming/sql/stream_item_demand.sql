SELECT item_id, count(*) AS line_count, count(DISTINCT work_date) AS demand_days,
       min(work_date) AS first_date, max(work_date) AS last_date,
       count(DISTINCT work_date) / (max(day_no) - min(day_no) + 1) AS demand_rate
FROM item_lines
JOIN (SELECT work_date, row_number() OVER (ORDER BY work_date) AS day_no FROM work_calendar) USING (work_date)
WHERE item_id IS NOT NULL GROUP BY ALL
