SELECT h.warehouse_id,
       CASE WHEN h.equipment IS NULL OR h.work_date IS NULL OR h.work_hour IS NULL OR h.line_count IS NULL
                THEN 'missing_value'
            WHEN h.work_date >= DATE '2019-01-18' THEN 'not_yet_history'
            WHEN c.work_date IS NULL THEN 'off_calendar'
            WHEN n.work_date IS NULL THEN 'flagged_day'
            WHEN h.work_hour NOT BETWEEN 6 AND 16 THEN 'off_hours'
            WHEN x.work_date IS NOT NULL THEN 'excluded_slot'
            ELSE 'kept' END AS reason,
       count(*) AS row_count, sum(h.line_count)::BIGINT AS line_count
FROM hourly_lines h
LEFT JOIN work_calendar c ON c.work_date = h.work_date
LEFT JOIN normal_days n ON n.work_date = h.work_date
LEFT JOIN listed_slots x ON x.warehouse_id = h.warehouse_id AND x.equipment = upper(h.equipment)
                        AND x.work_date = h.work_date AND x.work_hour = h.work_hour
WHERE h.warehouse_id IS NOT NULL
GROUP BY ALL
