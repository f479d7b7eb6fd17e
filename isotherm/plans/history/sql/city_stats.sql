-- uses: yearly_history
SELECT city, country,
    count(*) AS record_count,
    round(avg(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS temp_avg,
    round(min(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS temp_min,
    round(max(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS temp_max,
    min(year) AS year_min,
    max(year) AS year_max,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    sum(count(*)) OVER ()::BIGINT AS total_records
FROM yearly_history
GROUP BY city, country
