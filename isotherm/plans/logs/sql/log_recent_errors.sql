-- uses: log_entries
SELECT entry_id,
    row_number() OVER (ORDER BY event_time DESC, entry_id DESC)::INT AS row_no,
    event_time, level, message, trace_id, error_type, text['exception'] AS exception_text
FROM log_entries
WHERE service = 'query-api'
    AND is_error
    AND event_time >= (SELECT max(event_time) - INTERVAL 1 HOUR FROM log_entries)
