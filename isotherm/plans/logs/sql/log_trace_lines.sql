-- uses: log_entries
SELECT entry_id, trace_id,
    row_number() OVER (PARTITION BY trace_id ORDER BY event_time, entry_id)::INT AS row_no,
    event_time, service, level, message
FROM log_entries
WHERE trace_id IS NOT NULL
