-- uses: typed_polls
SELECT poll_id, location_name,
    row_number() OVER (PARTITION BY location_name ORDER BY poll_time, poll_id)::INT AS row_no,
    poll_time, temperature_celsius,
    sqrt(wind_u * wind_u + wind_v * wind_v) AS wind_speed,
    pressure, humidity
FROM typed_polls
WHERE location_name IS NOT NULL
    AND poll_time >= (SELECT max(poll_time) - INTERVAL 24 HOUR FROM typed_polls)
