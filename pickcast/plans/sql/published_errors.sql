SELECT * EXCLUDE (error_rate), abs(delta) AS absolute_error, error_rate, abs(error_rate) AS error_rate_abs
FROM scored_days
