-- uses: yearly_means
WITH departures AS (
    SELECT city, country, latitude_numeric, longitude_numeric, year,
        temperature - avg(temperature) OVER (
            PARTITION BY city, country, latitude_numeric, longitude_numeric
        ) AS departure
    FROM yearly_means
    WHERE latitude_numeric >= -90 AND latitude_numeric < 90
        AND longitude_numeric >= -180 AND longitude_numeric < 180
),
differences AS (
    SELECT *, departure - avg(departure) OVER (
        PARTITION BY year, floor(latitude_numeric / 5), floor(longitude_numeric / 5)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS difference
    FROM departures
    QUALIFY difference IS NOT NULL
),
records AS (
    SELECT city, country, latitude_numeric, longitude_numeric,
        count(*) AS num_years, stddev_samp(difference) AS deviation,
        list(year ORDER BY year) AS years, list(difference ORDER BY year) AS record
    FROM differences
    GROUP BY ALL
    HAVING num_years >= 30 AND deviation >= 1e-9
),
splits AS (
    SELECT city, country, latitude_numeric, longitude_numeric, num_years,
        years[k + 1] AS break_year,
        list_avg(record[k + 1:]) - list_avg(record[:k]) AS break_shift,
        (break_shift / deviation) ** 2 * k * (num_years - k) / num_years AS break_score
    FROM (SELECT *, unnest(range(1, num_years)) AS k FROM records)
),
best AS (
    SELECT * FROM splits
    QUALIFY break_score >= max(break_score) OVER (
        PARTITION BY city, country, latitude_numeric, longitude_numeric
    ) - 1e-9
)
SELECT * FROM best
QUALIFY break_year = min(break_year) OVER (
    PARTITION BY city, country, latitude_numeric, longitude_numeric
)
