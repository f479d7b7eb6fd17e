-- uses: yearly_means
SELECT city, country, latitude_numeric, longitude_numeric,
    count(*) AS num_years,
    avg(temperature) AS mean_temperature,
    if(stddev_samp(temperature) < 1e-9, 0, stddev_samp(temperature)) AS stddev_temperature
FROM yearly_means
GROUP BY ALL
HAVING count(*) >= 2
