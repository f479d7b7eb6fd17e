-- uses: log_entries
SELECT service, window_start,
    count(*) AS call_count,
    avg(duration_ms) AS avg_ms,
    quantile_cont(duration_ms, 0.95) AS p95_ms
FROM log_entries
WHERE duration_ms IS NOT NULL
GROUP BY ALL
