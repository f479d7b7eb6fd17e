-- uses: typed_polls, nearest_baselines, monthly_means
SELECT poll_id, location_name, poll_time, temperature_celsius, city, country,
    normal_temperature,
    deviation AS stddev_temperature,
    (temperature_celsius - normal_temperature) / if(deviation < 1e-9, NULL, deviation)
        AS temperature_zscore,
    coalesce(abs(temperature_zscore) > 2, false) AS is_anomaly
FROM typed_polls
LEFT JOIN nearest_baselines USING (latitude, longitude)
LEFT JOIN (
    SELECT (city, country, latitude_numeric, longitude_numeric) AS place, month,
        avg(temperature) AS normal_temperature, stddev_samp(temperature) AS deviation
    FROM monthly_means
    WHERE latitude_numeric IS NOT NULL
    GROUP BY ALL
) ON place IS NOT DISTINCT FROM (city, country, latitude_numeric, longitude_numeric)
    AND month = month(poll_time)
WHERE poll_time IS NOT NULL AND latitude + longitude IS NOT NULL
