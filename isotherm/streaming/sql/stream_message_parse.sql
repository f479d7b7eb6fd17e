WITH lines AS (
    SELECT message_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT DISTINCT message_id, string_split(payload, chr(10)) AS parts FROM poll_messages)
), fields AS (
    SELECT message_id, line_no,
        coalesce(json_type(record) = 'OBJECT', false) AS is_valid,
        record -> 'timestamp' AS forecast_time,
        record -> 'poll_time' AS poll_time,
        record -> 'location_name' AS location_name,
        record -> 'latitude' AS latitude,
        record -> 'longitude' AS longitude,
        record -> 'temperature_celsius' AS temperature_celsius,
        record -> 'wind_u' AS wind_u,
        record -> 'wind_v' AS wind_v,
        record -> 'pressure' AS pressure,
        record -> 'humidity' AS humidity
    FROM (SELECT *, try_cast(line AS JSON) AS record FROM lines WHERE regexp_matches(line, '\S'))
)
SELECT message_id, line_no, is_valid,
    if(
        regexp_full_match(COLUMNS('_time$'), '"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"'),
        try_cast(COLUMNS('_time$') ->> '$' AS TIMESTAMP),
        NULL
    ),
    if(json_type(location_name) = 'VARCHAR', location_name ->> '$', NULL) AS location_name,
    if(
        isfinite(try_cast(COLUMNS('itude|celsius|wind|pressure|humidity')::VARCHAR AS DOUBLE)),
        try_cast(COLUMNS('itude|celsius|wind|pressure|humidity') AS DOUBLE),
        NULL
    )
FROM fields
