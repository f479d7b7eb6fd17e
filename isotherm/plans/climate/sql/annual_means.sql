-- The places that get a climate zone, each with the mean of its twelve monthly means.
-- uses: valid_readings
SELECT city, country, latitude_numeric, longitude_numeric, avg(monthly_mean) AS annual_mean
FROM (
    SELECT city, country, latitude_numeric, longitude_numeric, month,
        avg(temperature) AS monthly_mean
    FROM valid_readings
    WHERE latitude_numeric IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) = 12
