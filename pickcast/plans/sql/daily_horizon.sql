SELECT warehouse_id, work_date, (work_date - DATE '2019-01-18')::INT AS days_ahead, c.* EXCLUDE (work_date)
FROM (SELECT DISTINCT warehouse_id FROM daily_lines WHERE work_date < DATE '2019-01-18'), coming_week c
