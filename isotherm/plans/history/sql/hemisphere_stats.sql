-- uses: yearly_means
SELECT if(latitude_numeric > 0, 'Northern', 'Southern') AS hemisphere,
    avg(temperature) AS avg_temperature,
    stddev_samp(temperature) AS stddev_temperature,
    count(*) AS total_records,
    count(DISTINCT (city, country)) FILTER (city IS NOT NULL AND country IS NOT NULL) AS num_cities
FROM yearly_means
WHERE latitude_numeric <> 0
GROUP BY ALL
