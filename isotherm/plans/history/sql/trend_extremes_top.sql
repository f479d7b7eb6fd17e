-- uses: city_trends
SELECT list_name,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY direction * warming_rate_per_decade DESC, city, country, latitude_numeric
    )::INT AS row_no,
    city, country, latitude_numeric, warming_rate_per_decade, mean_temp, first_year, last_year
FROM (
    SELECT *, unnest(['warming', 'cooling']) AS list_name, unnest([1, -1]) AS direction
    FROM city_trends
)
QUALIFY row_no <= 10
