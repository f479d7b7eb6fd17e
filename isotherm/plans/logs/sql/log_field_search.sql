-- uses: log_entries
SELECT *
FROM (
    SELECT
        unnest([
            if(user_name = 'svc-wallboard', 'user', NULL),
            if(text['function'] = 'get_data' AND text['module'] = 'main', 'handler', NULL),
            if(
                level = 'ERROR' AND user_name IS NOT NULL
                    AND regexp_full_match(city, 'Ostrevane|Old .*'),
                'city_errors',
                NULL
            ),
            if(
                trace_id IS NULL AND coalesce(level, '') NOT IN ('ERROR', 'CRITICAL'),
                'untraced',
                NULL
            )
        ]) AS search_name,
        entry_id, event_time, level, user_name, city, message
    FROM log_entries
    WHERE service = 'query-api'
)
WHERE search_name IS NOT NULL
