-- uses: capped_requests, yearly_history
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY year DESC, history.city, country, latitude_numeric, longitude_numeric
    )::INT AS row_no,
    history.*
FROM capped_requests AS request
JOIN yearly_history AS history ON coalesce(request.city, '') = '' OR request.city = history.city
WHERE endpoint = '/data' AND coalesce(row_limit, 100) BETWEEN 1 AND 1000
QUALIFY row_no <= least(coalesce(row_limit, 100), cap)
