-- uses: scored_polls
SELECT location_name,
    city || ' (' || country || ')' AS matched_city,
    round(temperature::DECIMAL(30, 9), 1)::DOUBLE AS current_temp,
    round(historical_mean_temperature::DECIMAL(30, 9), 1)::DOUBLE AS historical_avg,
    round(historical_stddev_temperature::DECIMAL(30, 9), 2)::DOUBLE AS std_dev,
    round(temperature_zscore::DECIMAL(30, 9), 2)::DOUBLE AS z_score,
    anomaly_status
FROM scored_polls
WHERE poll_id IS NOT NULL
    AND location_name IS NOT NULL
    AND latitude_numeric + longitude_numeric IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY poll_time DESC, poll_id DESC) = 1
