-- uses: yearly_means
SELECT city, country, latitude_numeric,
    count(*) AS num_years,
    10 * any_value(slope) AS warming_rate_per_decade,
    sqrt(sum(pow(temperature - intercept - slope * year, 2)) / (count(*) - 2)) AS residual_stddev,
    10 * residual_stddev / sqrt(regr_sxx(temperature, year)) AS rate_stderr,
    any_value(intercept + slope * 2050) AS projected_2050
FROM (
    SELECT *,
        regr_slope(temperature, year) OVER series AS slope,
        regr_intercept(temperature, year) OVER series AS intercept
    FROM yearly_means
    WINDOW series AS (PARTITION BY city, country, latitude_numeric)
)
GROUP BY city, country, latitude_numeric
HAVING count(*) >= 30 AND stddev_samp(temperature) >= 1e-9 AND stddev_samp(year) >= 1e-9
