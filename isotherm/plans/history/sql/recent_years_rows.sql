-- uses: last_five_years
SELECT
    row_number() OVER (ORDER BY year DESC, city, country, latitude_numeric, longitude_numeric)::INT
        AS row_no,
    *
FROM last_five_years
QUALIFY row_no <= 500
