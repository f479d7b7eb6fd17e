-- Each forecast step with the mean polled temperature of its position and time.
-- uses: judged_responses, typed_polls
SELECT response_id, step_no::INT AS step_no, forecast_time,
    floor((step_millis - first_millis) / 3600000)::BIGINT AS lead_hours,
    kelvin - 273.15 AS forecast_temp,
    observed_temp
FROM (
    SELECT response_id, latitude, longitude, millis[1] AS first_millis,
        generate_subscripts(millis, 1) AS step_no,
        unnest(millis) AS step_millis, unnest(kelvins) AS kelvin
    FROM judged_responses
    WHERE skip_reason IS NULL
)
JOIN (
    SELECT latitude, longitude, forecast_time, epoch_ms(forecast_time) AS step_millis,
        avg(temperature_celsius) AS observed_temp
    FROM typed_polls
    GROUP BY ALL
) USING (latitude, longitude, step_millis)
WHERE kelvin IS NOT NULL AND observed_temp IS NOT NULL
