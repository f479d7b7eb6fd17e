-- Each landed poll once, with invalid times and numbers as null.
SELECT DISTINCT poll_id,
    if(
        regexp_full_match(COLUMNS('_time$'), '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'),
        try_cast(COLUMNS('_time$') AS TIMESTAMP),
        NULL
    ),
    location_name,
    if(
        isfinite(COLUMNS('itude|celsius|wind|pressure|humidity')),
        COLUMNS('itude|celsius|wind|pressure|humidity'),
        NULL
    )
FROM weather_polls
