SELECT warehouse_id, equipment, work_date, work_hour, sum(line_count)::BIGINT AS line_count,
       coalesce(sum(line_count) FILTER (was_moved), 0)::BIGINT AS folded_lines
FROM (SELECT * REPLACE (least(greatest(work_hour, 6), 16) AS work_hour), work_hour NOT BETWEEN 6 AND 16 AS was_moved
      FROM slot_lines)
ANTI JOIN listed_slots USING (warehouse_id, equipment, work_date, work_hour)
GROUP BY ALL
