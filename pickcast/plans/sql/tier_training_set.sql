SELECT warehouse_id, tier, c.*, line_count
FROM tier_actuals JOIN usable_days c USING (work_date)
WHERE work_date BETWEEN DATE '2017-01-01' AND DATE '2019-05-31'
