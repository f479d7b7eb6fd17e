-- uses: log_entries
SELECT request.entry_id AS request_entry_id, outcome.entry_id AS outcome_entry_id,
    request.trace_id, request.event_time AS requested_at, request.path,
    outcome.status_code, outcome.error_type, outcome.duration_ms
FROM log_entries AS request
LEFT JOIN (
    FROM log_entries
    WHERE text['client_ip'] IS NULL AND (status_code IS NOT NULL OR error_type IS NOT NULL)
) AS outcome ON outcome.trace_id = request.trace_id
    AND outcome.event_time BETWEEN request.event_time AND request.event_time + INTERVAL 60 SECOND
WHERE request.trace_id IS NOT NULL AND request.text['client_ip'] IS NOT NULL
