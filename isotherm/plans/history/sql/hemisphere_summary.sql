-- uses: yearly_history
SELECT if(latitude_numeric > 0, 'North', 'South') AS hemisphere,
    round(avg(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS avg_temp,
    round(stddev_samp(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS stddev_temp,
    count(DISTINCT city) AS num_cities,
    count(*) AS total_records,
    count(*) FILTER (is_anomaly) AS anomaly_count
FROM yearly_history
WHERE latitude_numeric <> 0
GROUP BY ALL
