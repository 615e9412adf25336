SELECT warehouse_id, upper(tier) AS tier, work_date, member_no, row_id, forecast,
       count(*) OVER member - 1 AS replaced_rows
FROM tier_members
WINDOW member AS (PARTITION BY warehouse_id, upper(tier), work_date, member_no)
QUALIFY row_id = max(row_id) OVER member
