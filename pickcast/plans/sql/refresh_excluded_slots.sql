WITH detected AS (
    SELECT * FROM past_slots JOIN slot_boxes USING (warehouse_id, equipment, work_hour)
    WHERE line_count NOT BETWEEN lower_fence AND upper_fence
)
SELECT warehouse_id, equipment, work_date AS excluded_date, work_hour AS excluded_hour,
       CASE WHEN d.work_date IS NULL THEN 'listed' WHEN l.work_date IS NULL THEN 'detected' ELSE 'both' END AS origin
FROM listed_slots l FULL JOIN detected d USING (warehouse_id, equipment, work_date, work_hour)
