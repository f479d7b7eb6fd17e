-- uses: capped_requests, yearly_means
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY hit.city, country)::INT AS row_no,
    hit.city, country
FROM capped_requests
JOIN (SELECT DISTINCT city, country FROM yearly_means) AS hit
    ON contains(lower(hit.city), lower(search_text))
WHERE endpoint = '/search'
    AND length(search_text) >= 2
    AND coalesce(row_limit, 50) BETWEEN 1 AND 200
QUALIFY row_no <= least(coalesce(row_limit, 50), cap)
