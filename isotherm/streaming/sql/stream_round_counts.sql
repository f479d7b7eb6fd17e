-- uses: stream_poll_etl
SELECT message_id, make_timestamp(epoch_us(queued_at)) AS queued_at,
    count(*) AS total_count,
    count(*) FILTER (is_anomaly) AS anomaly_count
FROM stream_poll_etl
JOIN (SELECT DISTINCT message_id, queued_at FROM poll_messages) USING (message_id)
GROUP BY ALL
