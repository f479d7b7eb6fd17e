SELECT request_id, endpoint,
    CASE
        WHEN endpoint NOT IN ('/data', '/search', '/stats') THEN 'unknown_endpoint'
        WHEN endpoint <> '/stats' AND row_limit NOT BETWEEN 1 AND if(endpoint = '/search', 200, 1000)
            THEN 'limit_out_of_range'
        WHEN endpoint = '/search' AND length(coalesce(search_text, '')) < 2
            THEN 'search_text_too_short'
    END AS reason
FROM query_requests
WHERE reason IS NOT NULL
