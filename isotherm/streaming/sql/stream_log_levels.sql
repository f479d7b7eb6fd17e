-- uses: log_entries
SELECT service, level, window_start, count(*) AS entry_count FROM log_entries GROUP BY ALL
