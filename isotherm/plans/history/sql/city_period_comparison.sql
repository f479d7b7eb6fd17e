-- uses: yearly_means
SELECT city,
    max(year) - 19 AS recent_from,
    max(year) AS recent_to,
    round(avg(recent)::DECIMAL(30, 9), 2)::DOUBLE AS recent_avg,
    round(min(recent)::DECIMAL(30, 9), 2)::DOUBLE AS recent_min,
    round(max(recent)::DECIMAL(30, 9), 2)::DOUBLE AS recent_max,
    count(recent) AS recent_years,
    min(year) AS historical_from,
    max(year) - 20 AS historical_to,
    round(avg(earlier)::DECIMAL(30, 9), 2)::DOUBLE AS historical_avg,
    round(min(earlier)::DECIMAL(30, 9), 2)::DOUBLE AS historical_min,
    round(max(earlier)::DECIMAL(30, 9), 2)::DOUBLE AS historical_max,
    count(earlier) AS historical_years,
    round(recent_avg - historical_avg, 2) AS temperature_change
FROM (
    SELECT city, year,
        if(year > max(year) OVER (PARTITION BY city) - 20, temperature, NULL) AS recent,
        if(recent IS NULL, temperature, NULL) AS earlier
    FROM yearly_means
    WHERE city IS NOT NULL
)
GROUP BY city
