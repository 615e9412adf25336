SELECT warehouse_id, tier, c.*
FROM (SELECT DISTINCT warehouse_id, tier FROM tier_actuals WHERE work_date < DATE '2019-10-01'), usable_days c
WHERE work_date BETWEEN DATE '2019-10-01' AND DATE '2019-10-31'
