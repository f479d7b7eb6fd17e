-- uses: current_snapshot_etl, latitude_bands
SELECT latitude_band,
    round(avg(temperature_celsius)::DECIMAL(30, 9), 2)::DOUBLE AS avg_temp,
    round(avg(wind_speed)::DECIMAL(30, 9), 2)::DOUBLE AS avg_wind,
    round(avg(pressure)::DECIMAL(30, 9), 2)::DOUBLE AS avg_pressure,
    count(*) AS num_locations,
    count(*) FILTER (is_current_anomaly) AS num_anomalies
FROM current_snapshot_etl
JOIN latitude_bands ON latitude >= south AND latitude < north
GROUP BY ALL
