-- uses: scored_polls
SELECT * EXCLUDE (poll_id) FROM scored_polls WHERE message_id IS NOT NULL
