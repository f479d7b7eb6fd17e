-- uses: judged_responses
SELECT response_id, place_id, forecast_time,
    coalesce(place_name, 'Lat' || latitude || '_Lon' || longitude) AS location_name,
    latitude, longitude,
    kelvins[1] AS temperature,
    sqrt(wind_u * wind_u + wind_v * wind_v) AS wind_speed,
    if(wind_speed = 0, 270, (270 - degrees(atan2(wind_v, wind_u))) % 360) AS wind_direction,
    pressure, humidity,
    'unknown' AS weather_condition
FROM judged_responses
WHERE skip_reason IS NULL
