-- uses: log_entries
SELECT label_name, label_value, count(*) AS entry_count
FROM (
    SELECT unnest(['service', 'level', 'user']) AS label_name,
        unnest([service, level, if(service = 'query-api', user_name, NULL)]) AS label_value
    FROM log_entries
)
WHERE label_value IS NOT NULL
GROUP BY ALL
