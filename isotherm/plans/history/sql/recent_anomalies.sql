-- uses: last_five_years
SELECT
    row_number() OVER (
        ORDER BY abs(temperature_zscore) DESC, year, city, country,
            latitude_numeric, longitude_numeric
    )::INT AS row_no,
    *
FROM last_five_years
WHERE is_anomaly
QUALIFY row_no <= 50
