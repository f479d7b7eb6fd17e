-- uses: yearly_means, latitude_bands
SELECT city, country, latitude_numeric,
    count(*) AS num_years,
    min(year) AS first_year,
    max(year) AS last_year,
    avg(temperature) AS mean_temp,
    stddev_samp(temperature) AS temp_stddev,
    stddev_samp(year) AS year_stddev,
    corr(temperature, year) AS correlation,
    10 * regr_slope(temperature, year) AS warming_rate_per_decade,
    latitude_band
FROM yearly_means
LEFT JOIN latitude_bands ON latitude_numeric >= south AND latitude_numeric < north
GROUP BY ALL
HAVING num_years >= 30 AND temp_stddev >= 1e-9 AND year_stddev >= 1e-9
