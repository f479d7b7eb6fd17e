-- uses: yearly_history
WITH departures AS (
    SELECT year, latitude_numeric AS lat, longitude_numeric AS lon,
        temperature - historical_mean_temperature AS departure
    FROM yearly_history
    WHERE departure IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
),
distances AS (
    SELECT lat, lon,
        (5 * grid_row - 87.5)::DOUBLE AS cell_latitude,
        (5 * grid_column - 177.5)::DOUBLE AS cell_longitude,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - cell_latitude) / 2) ** 2
            + cos(radians(lat)) * cos(radians(cell_latitude))
                * sin(radians(lon - cell_longitude) / 2) ** 2
        ))) AS km
    FROM (SELECT DISTINCT lat, lon FROM departures), range(36) r(grid_row), range(72) c(grid_column)
)
SELECT year, cell_latitude, cell_longitude,
    count(*) AS num_places,
    sum((1 - km / 1200) * departure) / sum(1 - km / 1200) AS mean_departure,
    min(km) AS nearest_km
FROM departures JOIN distances USING (lat, lon)
WHERE km < 1200
GROUP BY ALL
