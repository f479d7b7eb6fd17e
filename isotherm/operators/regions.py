"""Connected-component labelling on the five-degree grid."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from isotherm.functions.geo import GRID_COLUMNS
from isotherm.schemas import INT, LONG, build_schema
from isotherm.session import register_pickle_by_value

register_pickle_by_value(__name__)


def connected_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``region_id`` (the region's minimum ``cell_id``) and ``region_cells`` (its cell count).

    Cells in a group are connected if they share an edge or corner, including across the
    antimeridian but not across a pole. Each cell must occur at most once per group, so a task's
    memory is bounded by the grid's 2,592 cells.
    """

    def label_regions(pdf: pd.DataFrame) -> pd.DataFrame:
        region_ids = pdf["cell_id"].map(_flood_fill_regions(pdf["cell_id"].tolist()))
        return pdf.assign(
            region_id=region_ids, region_cells=region_ids.map(region_ids.value_counts())
        )

    output_schema = build_schema(cells_df.schema, region_id=INT, region_cells=LONG)
    return cells_df.groupBy(*keys).applyInPandas(label_regions, output_schema)


def _flood_fill_regions(cells: Iterable[int]) -> dict[int, int]:
    """Map each cell to the minimum cell ID of its region by flood filling in ascending order."""
    unvisited = set(cells)
    region_by_cell = {}
    for seed in sorted(unvisited):
        frontier = {seed} & unvisited
        while frontier:
            unvisited -= frontier
            region_by_cell.update(dict.fromkeys(frontier, seed))
            frontier = {
                neighbour
                for cell in frontier
                for neighbour in _get_neighbouring_cells(cell)
            } & unvisited
    return region_by_cell


def _get_neighbouring_cells(cell: int) -> Iterator[int]:
    row, column = divmod(cell, GRID_COLUMNS)
    for row_offset in (-1, 0, 1):
        for column_offset in (-1, 0, 1):
            yield (row + row_offset) * GRID_COLUMNS + (
                column + column_offset
            ) % GRID_COLUMNS
