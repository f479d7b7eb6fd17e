-- Each request with the most rows that its caller's role may get.
SELECT query_requests.*, coalesce(max_results, 50) AS cap
FROM query_requests LEFT JOIN role_limits USING (client_role)
