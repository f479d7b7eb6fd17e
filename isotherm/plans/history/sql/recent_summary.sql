-- uses: yearly_history
SELECT year,
    count(DISTINCT city) AS num_cities,
    round(avg(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS global_avg_temp,
    round(min(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS min_temp,
    round(max(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS max_temp,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    count(*) FILTER (temperature_zscore > 2) AS hot_anomalies,
    count(*) FILTER (temperature_zscore < -2) AS cold_anomalies
FROM yearly_history
WHERE year >= (SELECT max(year) - 9 FROM yearly_history)
GROUP BY year
