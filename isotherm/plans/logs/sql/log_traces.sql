-- uses: log_entries
SELECT trace_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS entry_count,
    any_value(path ORDER BY event_time, entry_id) AS path,
    any_value(user_name ORDER BY event_time, entry_id) AS user_name,
    any_value(status_code ORDER BY event_time DESC, entry_id DESC) AS status_code,
    bool_or(is_error) AS has_error,
    coalesce(list(message ORDER BY event_time, entry_id) FILTER (message IS NOT NULL), [])
        AS messages
FROM log_entries
WHERE trace_id IS NOT NULL
GROUP BY trace_id
