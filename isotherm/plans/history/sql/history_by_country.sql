-- uses: yearly_history
SELECT
    row_number() OVER (ORDER BY year DESC, city, latitude_numeric, longitude_numeric)::INT
        AS row_no,
    *
FROM yearly_history
WHERE country = 'Velmoria'
QUALIFY row_no <= 1000
