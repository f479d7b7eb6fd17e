-- uses: monthly_means
SELECT country, year,
    count(*) AS tested_months,
    count(*) FILTER (temperature > highest + 1e-9) AS record_highs,
    count(*) FILTER (temperature < lowest - 1e-9) AS record_lows,
    sum(1 / (predecessors + 1)) AS expected_records
FROM (
    SELECT *,
        count(*) OVER earlier AS predecessors,
        max(temperature) OVER earlier AS highest,
        min(temperature) OVER earlier AS lowest
    FROM monthly_means
    WINDOW earlier AS (
        PARTITION BY city, country, latitude_numeric, longitude_numeric, month
        ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE predecessors > 0
GROUP BY ALL
