-- uses: log_entries
SELECT entry_id, event_time, trace_id, path, user_name, duration_ms, row_limit,
    coalesce(duration_ms > 1000, false) AS is_slow,
    coalesce(row_limit > 100, false) AS is_large
FROM log_entries
WHERE service = 'query-api' AND (is_slow OR is_large)
