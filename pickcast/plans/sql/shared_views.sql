-- Cleaned views of the input tables, on which the other definitions build.
WITH calendar_days AS (
    SELECT work_date, workday_of_month, week_of_month, day_of_week, day_of_month, month_of_year,
           year(work_date)::INT AS calendar_year, before_holiday, after_holiday, before_christmas, after_christmas
    FROM work_calendar
), normal_days AS (
    SELECT * FROM calendar_days WHERE before_holiday + after_holiday + before_christmas + after_christmas = 0
), usable_days AS (
    SELECT * FROM normal_days ANTI JOIN excluded_days ON excluded_date = work_date
), coming_week AS (
    SELECT * FROM calendar_days WHERE work_date BETWEEN DATE '2019-01-18' AND DATE '2019-01-25'
), unexcluded_days AS (
    SELECT warehouse_id, work_date, line_count
    FROM daily_lines d
    ANTI JOIN excluded_series_days x ON x.warehouse_id = d.warehouse_id AND x.excluded_date = d.work_date
    WHERE line_count IS NOT NULL
), ordinary_days AS (
    SELECT * FROM unexcluded_days SEMI JOIN normal_days USING (work_date)
), daily_history AS (
    SELECT * FROM ordinary_days WHERE work_date < DATE '2019-01-18'
), slot_lines AS (
    SELECT * REPLACE (upper(equipment) AS equipment) FROM hourly_lines WHERE COLUMNS(*) IS NOT NULL
), listed_slots AS (
    SELECT DISTINCT warehouse_id, upper(equipment) AS equipment, excluded_date AS work_date, excluded_hour AS work_hour
    FROM excluded_slots WHERE COLUMNS(*) IS NOT NULL
), operating_slots AS (
    SELECT warehouse_id, equipment, work_date, work_hour, sum(line_count)::BIGINT AS line_count
    FROM slot_lines SEMI JOIN work_calendar USING (work_date)
    WHERE work_hour BETWEEN 6 AND 16 GROUP BY ALL
), past_slots AS (
    SELECT * FROM operating_slots WHERE work_date < DATE '2019-01-18'
), hourly_history AS (
    SELECT * FROM past_slots
    SEMI JOIN normal_days USING (work_date)
    ANTI JOIN listed_slots USING (warehouse_id, equipment, work_date, work_hour)
), slot_boxes AS (
    SELECT warehouse_id, equipment, work_hour, n AS day_count,
           list_median(sums[1 : (n + 1) // 2]) AS lower_hinge,
           list_median(sums) AS median_lines,
           list_median(sums[n // 2 + 1 : n]) AS upper_hinge,
           lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
           upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM (SELECT warehouse_id, equipment, work_hour, count(*) AS n, list(line_count ORDER BY line_count) AS sums
          FROM past_slots GROUP BY ALL)
), tier_rows AS (
    SELECT * FROM tier_lines WHERE COLUMNS(*) IS NOT NULL
), tier_actuals AS (
    SELECT warehouse_id, upper(tier) AS tier, work_date, sum(line_count)::BIGINT AS line_count
    FROM tier_rows WHERE upper(tier) IN ('FLOW', 'BIN', 'PALL') GROUP BY ALL
    UNION ALL
    SELECT warehouse_id, 'ALL', work_date, sum(line_count)::BIGINT FROM tier_rows GROUP BY ALL
), finite_members AS (
    SELECT * REPLACE (upper(tier) AS tier) FROM tier_members WHERE isfinite(forecast)
), bands AS (
    SELECT warehouse_id, tier, work_date, count(*) AS member_count, avg(forecast) AS mean_forecast,
           avg(forecast) - 3 * stddev_samp(forecast) AS lower_bound,
           avg(forecast) + 3 * stddev_samp(forecast) AS upper_bound
    FROM finite_members SEMI JOIN usable_days USING (work_date)
    WHERE tier IN ('ALL', 'FLOW', 'BIN', 'PALL') GROUP BY ALL
), scored_days AS (
    SELECT warehouse_id, work_date, line_count, forecast, forecast - line_count AS delta,
           delta / nullif(line_count, 0) AS error_rate
    FROM stored_forecasts JOIN daily_lines USING (warehouse_id, work_date)
    WHERE isfinite(forecast) AND line_count IS NOT NULL
), checked_writes AS (
    SELECT write_id, warehouse_id, loaded_at,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
                THEN try_cast(date_text AS DATE) END AS work_date,
           CASE WHEN regexp_full_match(forecast_text, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                     AND isfinite(try_cast(forecast_text AS DOUBLE))
                THEN try_cast(forecast_text AS DOUBLE) END AS forecast,
           CASE WHEN warehouse_id IS NULL THEN 'no_warehouse'
                WHEN work_date IS NULL THEN 'bad_date'
                WHEN forecast IS NULL AND forecast_text <> 'NA' THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM forecast_updates
), winning_writes AS (
    SELECT *, count(*) OVER (PARTITION BY warehouse_id, work_date) AS write_count
    FROM checked_writes WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, work_date ORDER BY write_id DESC) = 1
), merged_forecasts AS (
    SELECT warehouse_id, work_date, CASE WHEN write_id IS NULL THEN s.forecast ELSE w.forecast END AS forecast,
           write_id, write_count, loaded_at, s.warehouse_id IS NOT NULL AS was_stored
    FROM stored_forecasts s FULL JOIN winning_writes w USING (warehouse_id, work_date)
), report_lines AS (
    SELECT try_cast(regexp_extract(file_name, '_0(\d+)_', 1) AS BIGINT) AS warehouse_id,
           try_cast(file_name[-14:-5] AS DATE) AS run_date,
           unnest(regexp_split_to_array(file_text, '\r?\n')) AS line
    FROM report_files WHERE regexp_full_match(file_name, 'holdout_0\d{1,18}_\d{4}-\d\d-\d\d\.csv')
), report_rows AS (
    SELECT * FROM (
        SELECT warehouse_id, run_date, f[1] AS row_no, f[2] AS workday_of_month, f[3] AS week_of_month,
               f[4] AS day_of_week, f[5] AS day_of_month, f[6] AS month_of_year, f[7] AS calendar_year,
               f[8] AS before_holiday, f[9] AS after_holiday, f[10] AS before_christmas, f[11] AS after_christmas,
               f[12]::BIGINT AS line_count, try_cast(split_part(line, ',', 13) AS DOUBLE) AS forecast
        FROM (SELECT *, [try_cast(field AS INT) FOR field IN string_split(replace(line, '"', ''), ',')] AS f
              FROM report_lines
              WHERE regexp_full_match(line, '"-?\d+"(,-?\d+){11},-?\d+(\.\d+)?([eE][-+]?\d+)?'))
    ) WHERE COLUMNS(*) IS NOT NULL AND isfinite(forecast)
)
