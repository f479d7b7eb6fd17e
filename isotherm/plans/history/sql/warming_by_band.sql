-- uses: city_trends
SELECT latitude_band, avg(warming_rate_per_decade) AS avg_warming_rate, count(*) AS num_cities,
    row_number() OVER (ORDER BY avg(warming_rate_per_decade) DESC, latitude_band)::INT AS row_no
FROM city_trends
GROUP BY latitude_band
