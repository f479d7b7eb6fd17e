-- The history's rows of its last five years, with the period's bounds.
-- uses: yearly_history
SELECT max(year) OVER () - 4 AS year_from, max(year) OVER () AS year_to, *
FROM yearly_history
QUALIFY year >= year_from
