-- uses: log_entries
SELECT service, as_of,
    count(*) FILTER (event_time >= as_of - INTERVAL 24 HOUR) AS today_count,
    count(*) - today_count AS yesterday_count,
    today_count / nullif(yesterday_count, 0) AS change_ratio
FROM (
    SELECT unnest(
        generate_series(min(hour_start), max(hour_start) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)
    ) AS as_of
    FROM log_entries
)
JOIN log_entries ON event_time < as_of AND event_time >= as_of - INTERVAL 48 HOUR
GROUP BY service, as_of
