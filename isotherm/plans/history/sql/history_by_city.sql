-- uses: yearly_history
SELECT
    row_number() OVER (ORDER BY year DESC, country, latitude_numeric, longitude_numeric)::INT
        AS row_no,
    *
FROM yearly_history
WHERE city = 'Ostrevane'
QUALIFY row_no <= 100
