-- The history's rows that lie on the five-degree grid, with their cell's row and column.
-- uses: yearly_history
SELECT *,
    floor((latitude_numeric + 90) / 5)::INT AS cell_row,
    floor((longitude_numeric + 180) / 5)::INT AS cell_column
FROM yearly_history
WHERE latitude_numeric >= -90 AND latitude_numeric < 90
    AND longitude_numeric >= -180 AND longitude_numeric < 180
