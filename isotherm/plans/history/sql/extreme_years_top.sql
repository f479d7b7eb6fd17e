-- uses: yearly_history
SELECT if(temperature_zscore > 0, 'hottest', 'coldest') AS list_name,
    row_number() OVER (
        PARTITION BY temperature_zscore > 0
        ORDER BY abs(temperature_zscore) DESC, year, city, country,
            latitude_numeric, longitude_numeric
    )::INT AS row_no,
    year, city, country, temperature,
    historical_mean_temperature, historical_stddev_temperature, temperature_zscore
FROM yearly_history
WHERE is_anomaly
QUALIFY row_no <= 10
