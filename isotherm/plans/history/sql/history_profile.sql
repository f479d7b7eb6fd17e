-- uses: yearly_means
SELECT count(*) AS total_records,
    count(DISTINCT (city, country)) AS num_cities,
    count(DISTINCT year) AS num_years,
    total_records / nullif(num_cities, 0) AS records_per_city
FROM yearly_means
