SELECT warehouse_id, equipment, work_date, work_hour, sum(line_count)::BIGINT AS line_count,
       (sum(line_count) FILTER (loaded_at < DATE '2019-01-11'))::BIGINT AS earlier_count,
       CASE WHEN min(loaded_at) >= DATE '2019-01-11' THEN 'inserted'
            WHEN max(loaded_at) < DATE '2019-01-11' THEN 'kept'
            ELSE 'updated' END AS outcome
FROM slot_lines GROUP BY ALL
