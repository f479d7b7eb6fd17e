-- The landed polls (with poll_id) and the queued records (with message_id), scored.
-- uses: typed_polls, stream_message_parse, nearest_baselines
SELECT poll_id, message_id, line_no,
    poll_time::DATE AS poll_date, poll_time, location_name, city, country,
    latitude AS latitude_numeric, longitude AS longitude_numeric,
    temperature_celsius AS temperature,
    mean_temperature AS historical_mean_temperature,
    stddev_temperature AS historical_stddev_temperature,
    (temperature_celsius - mean_temperature) / nullif(stddev_temperature, 0) AS temperature_zscore,
    coalesce(abs(temperature_zscore) > 2, false) AS is_anomaly,
    CASE
        WHEN temperature_zscore > 2 THEN '🔥 Exceptionally Hot'
        WHEN temperature_zscore < -2 THEN '❄️ Exceptionally Cold'
        ELSE '✓ Normal'
    END AS anomaly_status,
    wind_u, wind_v, pressure, humidity
FROM (
    FROM typed_polls WHERE poll_time IS NOT NULL
    UNION ALL BY NAME
    FROM stream_message_parse WHERE is_valid
)
LEFT JOIN nearest_baselines USING (latitude, longitude)
