SELECT s.*, lower_fence, upper_fence
FROM past_slots s JOIN slot_boxes USING (warehouse_id, equipment, work_hour)
WHERE line_count NOT BETWEEN lower_fence AND upper_fence
