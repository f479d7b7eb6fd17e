-- uses: stream_poll_etl
SELECT location_name,
    round(COLUMNS('^(avg|min|max)_')::DECIMAL(38, 9), 2)::DOUBLE,
    num_measurements
FROM (
    SELECT location_name,
        avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
        avg(wind) AS avg_wind, max(wind) AS max_wind, avg(pressure) AS avg_pressure,
        count(*) AS num_measurements
    FROM (SELECT *, sqrt(wind_u * wind_u + wind_v * wind_v) AS wind FROM stream_poll_etl)
    WHERE location_name IS NOT NULL
        AND poll_time >= (SELECT max(poll_time) FROM stream_poll_etl) - INTERVAL 24 HOUR
    GROUP BY ALL
)
