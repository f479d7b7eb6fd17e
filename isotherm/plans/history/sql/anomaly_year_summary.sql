-- uses: yearly_history
SELECT year, city, country,
    count(*) AS anomaly_count,
    avg(temperature) AS avg_temperature,
    max(temperature_zscore) AS max_zscore,
    min(temperature_zscore) AS min_zscore,
    count(*) FILTER (temperature_zscore > 2) AS hot_count,
    count(*) FILTER (temperature_zscore < -2) AS cold_count
FROM yearly_history
WHERE is_anomaly
GROUP BY ALL
