-- uses: judged_responses
SELECT place_id, epoch_ms(millis[step]::BIGINT)::DATE AS forecast_date,
    count(*) AS num_steps,
    max(fetched_at) AS last_fetched_at,
    min(kelvins[step] - 273.15) AS min_temp,
    avg(kelvins[step] - 273.15) AS avg_temp,
    max(kelvins[step] - 273.15) AS max_temp,
    max(sqrt(lists[3][step] ** 2 + lists[4][step] ** 2)) AS max_wind,
    avg(lists[5][step]) AS avg_pressure,
    avg(lists[6][step]) AS avg_humidity
FROM (
    SELECT *
    FROM (SELECT *, generate_subscripts(millis, 1) AS step FROM judged_responses)
    WHERE skip_reason IS NULL AND millis[step] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY place_id, millis[step] ORDER BY fetched_at DESC, response_id DESC, step DESC
    ) = 1
)
GROUP BY ALL
