SELECT s.*, lower_fence, upper_fence, CASE WHEN line_count < lower_fence THEN 'low' ELSE 'high' END AS direction
FROM operating_slots s JOIN slot_boxes USING (warehouse_id, equipment, work_hour)
WHERE work_date >= DATE '2019-01-18' AND line_count NOT BETWEEN lower_fence AND upper_fence
