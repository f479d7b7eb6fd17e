-- uses: log_entries
SELECT service, hour_start,
    row_number() OVER (PARTITION BY service, hour_start ORDER BY count(*) DESC, message)::INT
        AS row_no,
    message,
    count(*) AS error_count
FROM log_entries
WHERE is_error
GROUP BY service, hour_start, message
QUALIFY row_no <= 5
