SELECT warehouse_id, equipment, work_date, work_hour::INT AS work_hour,
       row_number() OVER (PARTITION BY warehouse_id, equipment ORDER BY work_date, work_hour)::INT AS slot_no,
       c.* EXCLUDE (work_date)
FROM (SELECT DISTINCT warehouse_id, equipment FROM slot_lines WHERE work_date < DATE '2019-01-18'),
     coming_week c, generate_series(6, 16) AS hours (work_hour)
