-- uses: city_trends
SELECT list_name,
    row_number() OVER (
        PARTITION BY list_name ORDER BY direction * rate DESC, city, country, latitude_numeric
    )::INT AS row_no,
    city, country, latitude_numeric, rate::DOUBLE AS warming_rate_per_decade,
    correlation, temp_stddev, year_stddev, first_year, last_year, mean_temp, num_years
FROM (
    SELECT *, round(warming_rate_per_decade::DECIMAL(30, 9), 4) AS rate,
        unnest(['warming', 'cooling']) AS list_name, unnest([1, -1]) AS direction
    FROM city_trends
)
WHERE list_name = 'warming' OR rate < 0
QUALIFY row_no <= 20
