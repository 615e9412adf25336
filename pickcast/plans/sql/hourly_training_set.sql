SELECT warehouse_id, equipment, work_date, work_hour,
       row_number() OVER (PARTITION BY warehouse_id, equipment ORDER BY work_date, work_hour)::INT AS slot_no,
       c.* EXCLUDE (work_date), line_count
FROM hourly_history JOIN calendar_days c USING (work_date)
