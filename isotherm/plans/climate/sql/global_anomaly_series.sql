-- uses: gridded_history
SELECT year,
    weighted_avg(departure, cos(radians(cell_row * 5 - 87.5))) AS global_departure,
    count(*) AS num_cells,
    sum(places)::BIGINT AS num_places
FROM (
    SELECT year, cell_row, cell_column,
        avg(temperature - historical_mean_temperature) AS departure, count(*) AS places
    FROM gridded_history
    WHERE historical_mean_temperature IS NOT NULL
    GROUP BY ALL
)
GROUP BY year
