-- uses: log_entries
SELECT service, level, window_start,
    count(*) AS entry_count,
    count(*) / 300 AS per_second,
    count(*) / 5 AS per_minute,
    sum(count(*)) OVER (PARTITION BY service, window_start)::BIGINT AS service_count
FROM (
    SELECT service, level,
        date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM log_entries
)
GROUP BY service, level, window_start
