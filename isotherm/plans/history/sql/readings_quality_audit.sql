-- uses: typed_readings
SELECT
    country,
    count(*) AS total_rows,
    count(*) FILTER (temperature_text IS NULL) AS missing_temperature,
    count(temperature_text) FILTER (temperature IS NULL) AS bad_temperature,
    count(temperature) FILTER (year IS NULL) AS bad_date,
    count(temperature + year) AS valid_rows,
    count(temperature + year) FILTER (latitude_numeric + longitude_numeric IS NULL)
        AS unlocated_rows,
    count(*) - count(DISTINCT (
        dt, temperature_text, average_temperature_uncertainty, city, latitude, longitude
    )) AS repeated_rows
FROM typed_readings
WHERE revision_id IS NULL
GROUP BY country
