-- uses: log_entries
SELECT service,
    event_time AS silent_from,
    coalesce(next_time, newest) AS silent_until,
    date_diff('microsecond', silent_from, silent_until) / 1e6 AS silent_seconds,
    next_time IS NULL AS is_open
FROM (
    SELECT service, event_time,
        lead(event_time) OVER (PARTITION BY service ORDER BY event_time) AS next_time,
        max(event_time) OVER () AS newest
    FROM log_entries
    WHERE service IS NOT NULL
)
WHERE silent_seconds > 120
