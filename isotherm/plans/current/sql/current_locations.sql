-- uses: forecast_extract
SELECT location_name, row_number() OVER (ORDER BY location_name)::INT AS row_no
FROM forecast_extract
GROUP BY location_name
