-- uses: typed_polls
SELECT *
FROM typed_polls
WHERE location_name IS NOT NULL AND poll_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY poll_time DESC, poll_id DESC) = 1
