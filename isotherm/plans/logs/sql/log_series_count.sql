-- uses: log_entries
SELECT window_start, user_name,
    count(DISTINCT (level, text['logger'], text['module'], text['function'], number['line']))
        AS series_count,
    count(*) AS entry_count
FROM log_entries
WHERE service = 'query-api'
GROUP BY ALL
