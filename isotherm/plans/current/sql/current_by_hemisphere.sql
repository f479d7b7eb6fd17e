-- uses: current_snapshot_etl
SELECT
    CASE WHEN latitude > 0 THEN 'North' WHEN latitude < 0 THEN 'South' ELSE 'Equatorial' END
        AS hemisphere,
    round(avg(temperature_celsius)::DECIMAL(30, 9), 2)::DOUBLE AS avg_temp_celsius,
    round(avg(wind_speed)::DECIMAL(30, 9), 2)::DOUBLE AS avg_wind_speed,
    round(avg(pressure)::DECIMAL(30, 9), 2)::DOUBLE AS avg_pressure,
    round(avg(humidity)::DECIMAL(30, 9), 2)::DOUBLE AS avg_humidity,
    count(*) AS num_locations,
    count(*) FILTER (is_current_anomaly) AS anomaly_count
FROM current_snapshot_etl
GROUP BY ALL
