-- uses: poll_series
SELECT location_name,
    round(avg(temperature_celsius)::DECIMAL(30, 9), 2)::DOUBLE AS avg_temp,
    round(min(temperature_celsius)::DECIMAL(30, 9), 2)::DOUBLE AS min_temp,
    round(max(temperature_celsius)::DECIMAL(30, 9), 2)::DOUBLE AS max_temp,
    round(avg(wind_speed)::DECIMAL(30, 9), 2)::DOUBLE AS avg_wind,
    round(max(wind_speed)::DECIMAL(30, 9), 2)::DOUBLE AS max_wind,
    round(avg(pressure)::DECIMAL(30, 9), 2)::DOUBLE AS avg_pressure,
    count(*) AS num_measurements
FROM poll_series
GROUP BY location_name
