-- uses: stream_poll_etl
SELECT row_number() OVER (ORDER BY poll_time DESC, message_id DESC, line_no DESC)::INT AS row_no, *
FROM stream_poll_etl
QUALIFY row_no <= 100
