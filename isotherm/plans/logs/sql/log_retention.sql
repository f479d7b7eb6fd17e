-- uses: log_entries
SELECT log_date, service,
    count(*) FILTER (event_time >= cutoff) AS kept_entries,
    count(*) FILTER (event_time < cutoff) AS expired_entries
FROM (SELECT *, max(event_time) OVER () - INTERVAL 168 HOUR AS cutoff FROM log_entries)
GROUP BY ALL
