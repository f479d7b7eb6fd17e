-- uses: scored_polls
SELECT row_number() OVER (ORDER BY poll_time DESC, poll_id DESC)::INT AS row_no,
    * EXCLUDE (message_id, line_no)
FROM scored_polls
WHERE poll_id IS NOT NULL AND contains(location_name, 'Port')
QUALIFY row_no <= 100
