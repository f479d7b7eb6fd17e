-- uses: monthly_means
SELECT city, country, latitude_numeric, longitude_numeric,
    (previous + INTERVAL 1 MONTH)::DATE AS gap_start,
    (covered - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', previous, covered) - 1)::INT AS missing_months
FROM (
    SELECT *, make_date(year, month, 1) AS covered,
        lag(covered) OVER (
            PARTITION BY city, country, latitude_numeric, longitude_numeric ORDER BY year, month
        ) AS previous
    FROM monthly_means
)
WHERE missing_months >= 1
