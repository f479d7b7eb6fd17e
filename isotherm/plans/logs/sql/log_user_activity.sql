-- uses: log_entries
SELECT user_name, hour_start,
    count(*) AS entry_count,
    count(*) FILTER (is_error) AS error_count,
    error_count / 3600 AS errors_per_second
FROM log_entries
WHERE service = 'query-api' AND user_name IS NOT NULL
GROUP BY user_name, hour_start
