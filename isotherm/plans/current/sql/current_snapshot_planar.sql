-- uses: latest_conditions, city_baselines
SELECT latest_conditions.*,
    city AS historical_city, country AS historical_country, latitude_numeric AS historical_lat,
    mean_temperature, stddev_temperature,
    sqrt(pow(latitude - latitude_numeric, 2) + pow(longitude - longitude_numeric, 2)) AS distance,
    (temperature_celsius - mean_temperature) / nullif(stddev_temperature, 0) AS temperature_zscore,
    coalesce(abs(temperature_zscore) > 2, false) AS is_current_anomaly,
    CASE
        WHEN temperature_zscore > 2 THEN 'Currently Exceptionally Hot'
        WHEN temperature_zscore < -2 THEN 'Currently Exceptionally Cold'
        ELSE 'Normal'
    END AS anomaly_status
FROM latest_conditions
LEFT JOIN city_baselines ON latitude_numeric + longitude_numeric IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY distance, city, country, latitude_numeric, longitude_numeric
) = 1
