-- uses: revised_yearly_means
SELECT
    year, city, country, latitude_numeric, longitude_numeric, temperature,
    mean AS historical_mean_temperature,
    if(deviation < 1e-9, 0, deviation) AS historical_stddev_temperature,
    (temperature - mean) / nullif(historical_stddev_temperature, 0) AS temperature_zscore,
    coalesce(abs(temperature_zscore) > 2, false) AS is_anomaly,
    CASE
        WHEN temperature_zscore > 2 THEN 'Exceptionally Hot'
        WHEN temperature_zscore < -2 THEN 'Exceptionally Cold'
        ELSE 'Normal'
    END AS anomaly_status,
    months_count
FROM revised_yearly_means
LEFT JOIN (
    SELECT city, country, avg(temperature) AS mean, stddev_samp(temperature) AS deviation
    FROM revised_yearly_means GROUP BY ALL
) USING (city, country)
