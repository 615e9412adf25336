SELECT warehouse_id, work_date, forecast, write_id,
       CASE WHEN write_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS outcome
FROM merged_forecasts
