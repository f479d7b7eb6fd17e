-- uses: yearly_history
SELECT
    row_number() OVER (ORDER BY city, country, latitude_numeric, longitude_numeric)::INT AS row_no,
    least(count(*) OVER (), 100) AS returned_count,
    *
FROM yearly_history
WHERE year = (SELECT max(year) FROM yearly_history)
QUALIFY row_no <= 100
