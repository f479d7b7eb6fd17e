-- uses: judged_responses
SELECT response_id, place_id, fetched_at, http_status, skip_reason
FROM judged_responses
WHERE skip_reason IS NOT NULL
