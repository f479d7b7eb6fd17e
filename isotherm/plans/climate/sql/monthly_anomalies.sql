-- uses: monthly_means
SELECT *,
    (temperature - normal_temperature) / stddev_temperature AS temperature_zscore,
    if(temperature_zscore > 0, 'Exceptionally Hot', 'Exceptionally Cold') AS anomaly_status
FROM (
    SELECT *,
        avg(temperature) OVER same_month AS normal_temperature,
        stddev_samp(temperature) OVER same_month AS stddev_temperature
    FROM monthly_means
    WINDOW same_month AS (PARTITION BY city, country, latitude_numeric, longitude_numeric, month)
)
WHERE stddev_temperature >= 1e-9 AND abs(temperature_zscore) > 2
