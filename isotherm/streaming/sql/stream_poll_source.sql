-- uses: judged_responses
SELECT response_id, forecast_time, fetched_at AS poll_time, place_name AS location_name,
    latitude, longitude, kelvins[1] - 273.15 AS temperature_celsius,
    wind_u, wind_v, pressure, humidity
FROM judged_responses
WHERE skip_reason IS NULL
