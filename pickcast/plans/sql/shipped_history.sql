SELECT warehouse_id, work_date, line_count, workday_of_month
FROM daily_lines JOIN work_calendar USING (work_date) WHERE work_date < DATE '2019-01-18'
