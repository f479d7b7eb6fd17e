-- uses: yearly_means
SELECT 'city' AS kind, city AS item, row_number() OVER (ORDER BY city)::INT AS row_no
FROM yearly_means WHERE city IS NOT NULL GROUP BY city
UNION ALL
SELECT 'country', country, row_number() OVER (ORDER BY country)::INT
FROM yearly_means WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'year', year::VARCHAR, row_number() OVER (ORDER BY year)::INT
FROM yearly_means GROUP BY year
