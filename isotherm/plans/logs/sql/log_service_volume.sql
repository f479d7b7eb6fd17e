-- uses: log_entries
SELECT service, date_trunc('minute', event_time) AS window_start, count(*) AS entry_count
FROM log_entries
GROUP BY 1, 2
