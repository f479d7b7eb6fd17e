-- uses: city_baselines
SELECT place_id,
    row_number() OVER (
        PARTITION BY place_id
        ORDER BY distance_km, city, country, latitude_numeric, longitude_numeric
    )::INT AS row_no,
    city, country, latitude_numeric, longitude_numeric, distance_km, mean_temperature
FROM (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(lat - latitude_numeric) / 2), 2)
        + cos(radians(lat)) * cos(radians(latitude_numeric))
            * pow(sin(radians(lon - longitude_numeric) / 2), 2)
    ))) AS distance_km
    FROM watched_places
    JOIN city_baselines ON abs(latitude_numeric) <= 90 AND abs(longitude_numeric) <= 180
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
QUALIFY row_no <= 3
