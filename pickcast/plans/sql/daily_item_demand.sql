SELECT item_id, work_date, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT warehouse_id) AS warehouse_count
FROM item_lines WHERE item_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL
