-- uses: log_entries
SELECT entry_id, event_time, log_date, service, level, message, trace_id, user_name,
    source_file, raw_line
FROM log_entries
