SELECT warehouse_id, work_date, row_number() OVER (PARTITION BY warehouse_id ORDER BY work_date)::INT AS day_no,
       c.* EXCLUDE (work_date), line_count
FROM daily_history JOIN calendar_days c USING (work_date)
