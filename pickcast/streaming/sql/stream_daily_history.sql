SELECT warehouse_id, c.*, line_count FROM ordinary_days JOIN calendar_days c USING (work_date)
