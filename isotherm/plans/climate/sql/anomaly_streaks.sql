-- uses: yearly_history
SELECT city, country, latitude_numeric, longitude_numeric, anomaly_status,
    min(year) AS first_year,
    max(year) AS last_year,
    count(*)::INT AS num_years,
    arg_max(temperature_zscore, abs(temperature_zscore)) AS peak_zscore
FROM (
    SELECT *, year - row_number() OVER (
        PARTITION BY city, country, latitude_numeric, longitude_numeric, anomaly_status
        ORDER BY year
    ) AS streak
    FROM yearly_history
    WHERE is_anomaly
)
GROUP BY city, country, latitude_numeric, longitude_numeric, anomaly_status, streak
