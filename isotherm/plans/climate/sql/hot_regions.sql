-- uses: gridded_history
WITH RECURSIVE cells AS (
    SELECT year, 72 * cell_row + cell_column AS cell_id, count(*) AS hot_places
    FROM gridded_history
    WHERE temperature_zscore > 2
    GROUP BY ALL
), reached (year, cell_id, other) AS (
    SELECT year, cell_id, cell_id FROM cells
    UNION
    SELECT reached.year, reached.cell_id, cells.cell_id
    FROM reached
    JOIN cells ON cells.year = reached.year
        AND abs(cells.cell_id // 72 - other // 72) <= 1
        AND abs(cells.cell_id % 72 - other % 72) IN (0, 1, 71)
)
SELECT year, cell_id, hot_places, min(other) AS region_id, count(*) AS region_cells
FROM cells JOIN reached USING (year, cell_id)
GROUP BY ALL
