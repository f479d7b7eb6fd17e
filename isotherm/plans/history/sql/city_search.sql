-- uses: yearly_means
SELECT row_number() OVER (ORDER BY city, country)::INT AS row_no, city, country
FROM (SELECT DISTINCT city, country FROM yearly_means)
WHERE contains(lower(city), 'or')
QUALIFY row_no <= 50
