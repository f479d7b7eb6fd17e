-- uses: capped_requests, city_stats
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY stats.city, country)::INT AS row_no,
    stats.* EXCLUDE (total_records)
FROM capped_requests AS request
JOIN city_stats AS stats ON coalesce(request.city, '') = '' OR request.city = stats.city
WHERE endpoint = '/stats'
QUALIFY row_no <= cap
