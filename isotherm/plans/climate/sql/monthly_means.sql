-- The mean of each place's valid readings in each year and month.
-- uses: valid_readings
SELECT city, country, latitude_numeric, longitude_numeric, year, month,
    avg(temperature) AS temperature
FROM valid_readings
GROUP BY ALL
