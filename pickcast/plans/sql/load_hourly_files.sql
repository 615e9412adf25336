SELECT loaded_at::DATE AS load_date,
       CASE WHEN warehouse_id IS NULL OR equipment IS NULL OR work_date IS NULL OR work_hour IS NULL
                 OR line_count IS NULL THEN 'missing_value'
            WHEN work_hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
            ELSE 'accepted' END AS status,
       count(*) AS row_count, sum(line_count)::BIGINT AS line_count, count(DISTINCT equipment) AS equipment_spellings
FROM hourly_lines GROUP BY ALL
