-- uses: valid_readings
SELECT city, country, latitude_numeric, longitude_numeric, year,
    avg(temperature) AS temperature, count(*) AS months_count
FROM valid_readings
GROUP BY ALL
HAVING count(*) >= 6
