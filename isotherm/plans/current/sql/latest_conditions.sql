-- The conditions of each place's latest usable response.
-- uses: forecast_extract
SELECT forecast_extract.*, temperature - 273.15 AS temperature_celsius
FROM forecast_extract JOIN forecast_responses USING (response_id, place_id)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1
