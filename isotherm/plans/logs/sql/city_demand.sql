-- uses: log_entries, yearly_means
SELECT city, lookups, num_users,
    coalesce(held, 0) AS history_rows, last_year, held IS NOT NULL AS is_known
FROM (
    SELECT city, count(*) AS lookups, count(DISTINCT user_name) AS num_users
    FROM log_entries
    WHERE service = 'query-api' AND city IS NOT NULL AND row_limit IS NOT NULL
    GROUP BY city
)
LEFT JOIN (
    SELECT city, count(*) AS held, max(year) AS last_year FROM yearly_means GROUP BY city
) USING (city)
