-- Every response with its place, its lists of numbers and the reason, if any, to skip it.
SELECT response_id, place_id, fetched_at, http_status, place_name,
    lat AS latitude, lon AS longitude, lists,
    lists[1] AS millis, lists[2] AS kelvins, lists[3][1] AS wind_u, lists[4][1] AS wind_v,
    lists[5][1] AS pressure, lists[6][1] AS humidity,
    epoch_ms(millis[1]::BIGINT) AS forecast_time,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'failure_status'
        WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'unreadable_body'
        WHEN forecast_time IS NULL THEN 'no_forecast_step'
        WHEN isfinite(lat + lon) IS NOT true THEN 'unknown_position'
    END AS skip_reason
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at), [
        [
            if(
                json_type(item) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    AND isfinite(try_cast(item AS DOUBLE)),
                try_cast(item AS DOUBLE),
                NULL
            )
            FOR item IN try_cast(listed AS JSON[])
        ]
        FOR listed IN json_extract(answer, [
            'ts', 'temp-surface', 'wind_u-surface', 'wind_v-surface',
            'pressure-surface', 'rh-surface'
        ])
    ] AS lists
    FROM (SELECT *, try_cast(body AS JSON) AS answer FROM forecast_responses)
)
LEFT JOIN watched_places USING (place_id)
