-- uses: current_snapshot_etl
SELECT place_id, location_name, forecast_time, temperature_celsius, mean_temperature,
    temperature_zscore, anomaly_status, wind_speed, wind_direction, pressure, humidity
FROM current_snapshot_etl
WHERE contains(location_name, 'Port')
