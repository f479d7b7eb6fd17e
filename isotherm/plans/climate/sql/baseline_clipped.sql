-- uses: yearly_means
WITH RECURSIVE passes (city, country, num_rounds, all_years, kept) AS (
    SELECT city, country, 0, count(*), list(temperature)
    FROM yearly_means
    WHERE city IS NOT NULL AND country IS NOT NULL
    GROUP BY city, country
    UNION ALL
    SELECT city, country, num_rounds + 1, all_years,
        list_filter(kept, lambda t: abs(t - mean) <= 2 * deviation) AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE deviation >= 1e-9 AND len(remaining) < len(kept)
)
SELECT city, country, num_rounds,
    len(kept) AS kept_years,
    all_years - len(kept) AS removed_years,
    list_avg(kept) AS mean_temperature,
    if(list_stddev_samp(kept) < 1e-9, 0, list_stddev_samp(kept)) AS stddev_temperature
FROM passes
QUALIFY num_rounds = max(num_rounds) OVER (PARTITION BY city, country)
