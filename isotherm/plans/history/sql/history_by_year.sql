-- uses: yearly_history
SELECT
    row_number() OVER (ORDER BY city, country, latitude_numeric, longitude_numeric)::INT AS row_no,
    *
FROM yearly_history
WHERE year = 2000
QUALIFY row_no <= 1000
