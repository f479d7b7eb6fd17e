-- uses: log_entries
SELECT text['country'] AS country, hour_start, count(*) AS entry_count
FROM log_entries
WHERE service = 'query-api' AND country IS NOT NULL
GROUP BY ALL
