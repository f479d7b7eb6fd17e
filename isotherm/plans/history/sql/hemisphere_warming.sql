-- uses: yearly_means
SELECT hemisphere, avg(rate) AS avg_warming_rate, count(*) AS num_cities
FROM (
    SELECT if(latitude_numeric > 0, 'Northern', 'Southern') AS hemisphere, city, country,
        10 * regr_slope(temperature, year) AS rate
    FROM yearly_means
    WHERE latitude_numeric <> 0
    GROUP BY ALL
    HAVING count(*) >= 30 AND stddev_samp(temperature) >= 1e-9 AND stddev_samp(year) >= 1e-9
)
GROUP BY ALL
