-- uses: log_entries
SELECT entry_id, user_name,
    row_number() OVER (PARTITION BY user_name ORDER BY event_time, entry_id)::INT AS row_no,
    event_time,
    concat(text['timestamp'], ' - ', user_name, ': ', message) AS audit_line
FROM log_entries
WHERE service = 'query-api'
    AND user_name IS NOT NULL
    AND event_time >= (SELECT max(event_time) - INTERVAL 24 HOUR FROM log_entries)
