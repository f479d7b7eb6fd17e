-- The months that the estimates are proven on, each with the normal of the other months.
-- uses: monthly_means
SELECT city, country, latitude_numeric, longitude_numeric, year, month,
    temperature AS actual_temperature,
    avg(temperature) FILTER ((12 * year + month) % 7 <> 0) OVER (
        PARTITION BY city, country, latitude_numeric, longitude_numeric, month
    ) AS normal_temperature
FROM monthly_means
QUALIFY (12 * year + month) % 7 = 0 AND normal_temperature IS NOT NULL
