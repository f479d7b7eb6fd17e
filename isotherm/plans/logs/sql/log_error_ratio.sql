-- uses: log_entries
SELECT service, window_start,
    count(*) AS entry_count,
    count(*) FILTER (is_error) AS error_count,
    error_count / 300 AS errors_per_second,
    error_count / entry_count AS error_ratio,
    20 * error_count > entry_count AS is_alert
FROM log_entries
GROUP BY service, window_start
