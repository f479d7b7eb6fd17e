-- uses: typed_polls
SELECT location_name, date_trunc('hour', poll_time) AS hour_start,
    count(*) AS num_measurements,
    avg(temperature_celsius) AS avg_temp,
    min(temperature_celsius) AS min_temp,
    max(temperature_celsius) AS max_temp,
    avg(sqrt(wind_u * wind_u + wind_v * wind_v)) AS avg_wind,
    max(sqrt(wind_u * wind_u + wind_v * wind_v)) AS max_wind,
    avg(pressure) AS avg_pressure
FROM typed_polls
WHERE location_name IS NOT NULL AND poll_time IS NOT NULL
GROUP BY ALL
