SELECT * EXCLUDE (loaded_at) FROM hourly_lines
WHERE upper(equipment) = 'TOTE' AND work_hour = 10 AND work_date BETWEEN DATE '2018-05-01' AND DATE '2019-01-17'
