SELECT b.*,
       min(line_count) FILTER (line_count >= lower_fence) AS lower_whisker,
       max(line_count) FILTER (line_count <= upper_fence) AS upper_whisker,
       count(*) FILTER (line_count NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
FROM slot_boxes b JOIN past_slots USING (warehouse_id, equipment, work_hour)
GROUP BY ALL
