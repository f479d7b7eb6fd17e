-- Each shipped line once, with maps of its text and number fields and its time if it is valid.
SELECT entry_id, source_file, raw_line, text, number,
    CASE WHEN regexp_full_match(
        text['timestamp'], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    ) THEN make_timestamp(epoch_us(try_cast(text['timestamp'] AS TIMESTAMPTZ))) END AS event_time
FROM (
    SELECT *,
        map_from_entries([
            (field.key, nullif(field.value ->> '$', '')) FOR field IN fields
            IF json_type(field.value) = 'VARCHAR'
        ]) AS text,
        map_from_entries([
            (field.key, try_cast(field.value AS DOUBLE)) FOR field IN fields
            IF json_type(field.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                AND isfinite(try_cast(field.value AS DOUBLE))
        ]) AS number
    FROM (
        SELECT *, map_entries(try_cast(try_cast(raw_line AS JSON) AS MAP(VARCHAR, JSON))) AS fields
        FROM (SELECT DISTINCT * FROM service_logs)
    )
)
