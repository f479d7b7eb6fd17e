-- For every polled position, the baseline that is nearest on a flat map.
-- uses: typed_polls, stream_message_parse, city_baselines
SELECT *
FROM (
    SELECT latitude, longitude FROM typed_polls
    UNION
    SELECT latitude, longitude FROM stream_message_parse
)
JOIN city_baselines ON latitude + longitude + latitude_numeric + longitude_numeric IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude
    ORDER BY sqrt(pow(latitude - latitude_numeric, 2) + pow(longitude - longitude_numeric, 2)),
        city, country, latitude_numeric, longitude_numeric
) = 1
