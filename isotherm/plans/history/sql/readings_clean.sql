-- uses: typed_readings
SELECT dt, temperature AS average_temperature, average_temperature_uncertainty, city, country,
    latitude, longitude, reading_date, year, latitude_numeric, longitude_numeric
FROM typed_readings
WHERE revision_id IS NULL AND temperature IS NOT NULL
