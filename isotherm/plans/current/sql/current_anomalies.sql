-- uses: current_snapshot_etl
SELECT place_id,
    row_number() OVER (ORDER BY abs(temperature_zscore) DESC, place_id)::INT AS row_no,
    location_name, historical_city, historical_country, temperature_celsius,
    mean_temperature, stddev_temperature, temperature_zscore, anomaly_status
FROM current_snapshot_etl
WHERE is_current_anomaly
