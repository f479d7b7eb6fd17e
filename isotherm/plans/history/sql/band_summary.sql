-- uses: yearly_means, latitude_bands
SELECT latitude_band,
    round(avg(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS avg_temp,
    round(min(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS min_temp,
    round(max(temperature)::DECIMAL(30, 9), 2)::DOUBLE AS max_temp,
    count(DISTINCT city) AS num_cities,
    count(*) AS total_records
FROM yearly_means
LEFT JOIN latitude_bands ON latitude_numeric >= south AND latitude_numeric < north
GROUP BY ALL
