-- Every original reading and every revision, with its values read; malformed ones are null.
SELECT
    revision_id,
    received_at,
    nullif(dt, '') AS dt,
    nullif(average_temperature, '') AS temperature_text,
    CASE
        WHEN regexp_full_match(average_temperature, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(average_temperature AS DOUBLE))
        THEN try_cast(average_temperature AS DOUBLE)
    END AS temperature,
    nullif(average_temperature_uncertainty, '') AS average_temperature_uncertainty,
    nullif(city, '') AS city,
    nullif(country, '') AS country,
    nullif(latitude, '') AS latitude,
    nullif(longitude, '') AS longitude,
    CASE
        WHEN regexp_full_match(dt, '\d{4}-\d\d-\d\d') AND dt >= '0001' THEN try_cast(dt AS DATE)
    END AS reading_date,
    year(reading_date)::INT AS year,
    month(reading_date)::INT AS month,
    try_cast(regexp_extract(latitude, '^(\d+\.?\d*|\.\d+)[NS]$', 1) AS DOUBLE)
        * if(latitude LIKE '%S', -1, 1) + 0 AS latitude_numeric,
    try_cast(regexp_extract(longitude, '^(\d+\.?\d*|\.\d+)[EW]$', 1) AS DOUBLE)
        * if(longitude LIKE '%W', -1, 1) + 0 AS longitude_numeric
FROM (FROM city_temperatures UNION ALL BY NAME FROM temperature_revisions)
