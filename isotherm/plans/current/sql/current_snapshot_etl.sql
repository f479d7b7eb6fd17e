-- uses: latest_conditions, yearly_means
SELECT latest_conditions.*,
    city AS historical_city, country AS historical_country, latitude_numeric AS historical_lat,
    mean_temperature,
    if(deviation < 1e-9, 0, deviation) AS stddev_temperature,
    abs(latitude - latitude_numeric) AS distance,
    (temperature_celsius - mean_temperature) / nullif(stddev_temperature, 0) AS temperature_zscore,
    coalesce(abs(temperature_zscore) > 2, false) AS is_current_anomaly,
    CASE
        WHEN temperature_zscore > 2 THEN 'Currently Exceptionally Hot'
        WHEN temperature_zscore < -2 THEN 'Currently Exceptionally Cold'
        ELSE 'Normal'
    END AS anomaly_status
FROM latest_conditions
LEFT JOIN (
    SELECT city, country, latitude_numeric,
        avg(temperature) AS mean_temperature, stddev_samp(temperature) AS deviation
    FROM yearly_means GROUP BY ALL HAVING count(*) >= 2
) ON latitude_numeric IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY distance, city, country, latitude_numeric
) = 1
