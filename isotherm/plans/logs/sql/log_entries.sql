-- The lines that are JSON objects with a valid time, with their commonly used fields.
-- uses: decoded_lines
SELECT *,
    event_time::DATE AS log_date,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    date_trunc('hour', event_time) AS hour_start,
    contains(raw_line, 'ERROR') AS is_error,
    text['service'] AS service,
    text['level'] AS level,
    text['message'] AS message,
    text['trace_id'] AS trace_id,
    text['user'] AS user_name,
    text['path'] AS path,
    text['city'] AS city,
    text['error_type'] AS error_type,
    try_cast(if(number['status_code'] % 1 = 0, number['status_code'], NULL) AS INT) AS status_code,
    number['duration_ms'] AS duration_ms,
    number['limit'] AS row_limit
FROM decoded_lines
WHERE event_time IS NOT NULL
