-- The yearly means once the latest revision of each month has replaced its readings.
-- uses: typed_readings
SELECT city, country, latitude_numeric, longitude_numeric, year,
    avg(temperature) AS temperature, count(temperature) AS months_count
FROM (
    SELECT * FROM typed_readings
    WHERE reading_date IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY city, country, latitude_numeric, longitude_numeric, year, month
        ORDER BY received_at DESC NULLS LAST, revision_id DESC
    ) = 1
)
GROUP BY ALL
HAVING months_count >= 6
