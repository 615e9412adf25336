WITH days AS (
    SELECT * FROM calendar_days WHERE work_date BETWEEN DATE '2016-11-01' AND DATE '2017-12-31'
), counts AS (
    SELECT item_id, work_date, count(*) AS n
    FROM item_lines SEMI JOIN days USING (work_date) WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT item_id, days.*, coalesce(n, 0) AS line_count, (n IS NOT NULL)::INT AS demanded
FROM (SELECT DISTINCT item_id FROM counts) CROSS JOIN days LEFT JOIN counts USING (item_id, work_date)
