"""Exact cosine similarity self-join using epsilon grid order (Böhm et al., 2001).

Unit vectors with a cosine of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other,
and so do their projections onto orthonormal axes. The vectors are sorted by their cell in a grid of
that width on the leading principal axes. The sorted sequence is then self-joined recursively by
interval, pruning any pair of intervals whose bounding boxes are more than epsilon apart.

Pruning efficiency depends on the data. If the spread along every axis is not much above epsilon,
nearly all blocks are compared and the work is quadratic, though still evenly distributed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.components import connected_components
from isotherm.llm.embeddings.block_join import (
    Block,
    join_blocks,
    to_matrix,
    unit_vectors,
)
from isotherm.llm.rows import deduplicate_by_id
from isotherm.operators.joins import null_safe_join
from isotherm.operators.ranking import with_row_number
from isotherm.sources.scratch import ScratchDir

# PCA uses at most this many leading dimensions. The choice of axes does not affect the links found.
_MAX_FITTED_COMPONENTS = 1024


@dataclass(frozen=True)
class Grid:
    """Tuning parameters for the similarity join. They do not affect the result.

    ``axes`` principal axes are fitted on at most ``sample_size`` vectors. A task joins blocks of
    ``block_size`` vectors; larger intervals are split into ``fan_out`` parts.
    """

    axes: int = 12
    sample_size: int = 10_000
    block_size: int = 4096
    fan_out: int = 16

    def __post_init__(self) -> None:
        if min(self.axes, self.sample_size, self.block_size, self.fan_out - 1) < 1:
            raise ValueError(
                "all sizes of a grid must be positive, and fan_out at least 2"
            )


def near_vector_groups(
    df: DataFrame, threshold: float = 0.95, grid: Grid = Grid()
) -> DataFrame:
    """Group near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two vectors are linked if their ``embedding`` values have a double-precision cosine similarity
    of at least ``threshold``. Each connected component is identified by its minimum id, and that
    vector is kept. Vectors of different lengths are not linked. Null, empty and zero vectors, and
    those with a null or non-finite element, have no links. Identical vectors are deduplicated
    before the join. Ids are handled as in ``deduplicate_by_id``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scratch = ScratchDir(df.sparkSession, "near-vectors")
    df = deduplicate_by_id(
        df.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    valid_vectors = df.filter(_is_finite_nonzero(F.col("embedding")))
    distinct_vectors = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    distinct_vectors = scratch.stage(
        "distinct", distinct_vectors.withColumn("length", F.size("embedding"))
    )
    matches = scratch.stage(
        "links", _similarity_self_join(scratch, distinct_vectors, threshold, grid)
    )
    components = connected_components(matches.select("vec_id", "reached"))
    link_counts = matches.groupBy(F.col("vec_id").alias("node")).agg(
        F.sum("links").alias("links")
    )

    duplicate_groups = distinct_vectors.filter("copies > 1").selectExpr(
        "embedding", "vec_id AS original", "copies"
    )
    duplicates = null_safe_join(
        valid_vectors, duplicate_groups, ["embedding"], "inner"
    ).drop("embedding")
    members = df.select("vec_id").join(duplicates, "vec_id", "left")
    members = members.withColumn("node", F.coalesce("original", "vec_id"))
    component_id = F.coalesce("least", "node")
    groups = null_safe_join(
        members, link_counts.join(components, "node", "left"), ["node"]
    ).select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies, 1) - 1").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
    return scratch.conclude(groups)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _similarity_self_join(
    scratch: ScratchDir, vectors: DataFrame, threshold: float, grid: Grid
) -> DataFrame:
    # Add a tolerance so rounding errors don't prune a pair that lies exactly on the threshold.
    epsilon = math.sqrt(2 - 2 * threshold) + 1e-6
    schema = f"{vectors.schema.toDDL()}, point array<double>"
    projected = vectors.mapInArrow(
        partial(_project_embeddings, _fit_principal_axes(vectors, grid)), schema
    )
    cell = F.transform("point", lambda x: F.floor(x / epsilon))
    projected = scratch.stage("located", projected.withColumn("cell", cell))
    ranked = with_row_number(
        projected, [F.col("cell"), F.col("vec_id")], ["length"], kind="long"
    )
    ranked = ranked.withColumn("block", F.expr(f"(row_no - 1) DIV {grid.block_size}"))

    boxes = _aggregate_bounding_boxes(
        ranked.selectExpr("*", "point AS low", "point AS high"), "block", grid
    )
    pairs = find_candidate_block_pairs(scratch.stage("boxes", boxes), epsilon, grid)
    member = F.struct("row_no", "vec_id", "copies", "embedding", "point")
    blocks = ranked.groupBy("length", "block").agg(F.sort_array(F.collect_list(member)))
    for side in ("a", "b"):
        side_blocks = blocks.toDF("length", side, f"{side}_members")
        pairs = null_safe_join(pairs, side_blocks, ["length", side], "inner")
    join_fn = partial(_join_block_pairs, threshold, epsilon)
    return pairs.mapInArrow(join_fn, "vec_id long, links long, reached long")


def find_candidate_block_pairs(
    boxes: DataFrame, epsilon: float, grid: Grid
) -> DataFrame:
    """Find block pairs ``a <= b`` per vector ``length`` with bounding boxes within ``epsilon``.

    The search starts with the whole sequence paired with itself and refines it level by level.
    """
    max_block = boxes.agg(F.max("block")).first()[0] or 0
    width = 1
    while width <= max_block:
        width *= grid.fan_out
    pairs = boxes.filter("block = 0").selectExpr("length", "block AS a", "block AS b")
    squared_gap_sql = (
        "pow(greatest(a_low[{0}] - b_high[{0}], b_low[{0}] - a_high[{0}], 0), 2)"
    )
    is_within_epsilon = (
        F.expr(" + ".join(map(squared_gap_sql.format, range(grid.axes))))
        <= epsilon * epsilon
    )
    while width := width // grid.fan_out:
        intervals = _aggregate_bounding_boxes(boxes, F.expr(f"block DIV {width}"), grid)
        for side in ("a", "b"):
            first_child = F.col(side) * grid.fan_out
            child_pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + grid.fan_out - 1))
            )
            side_boxes = intervals.toDF("length", side, f"{side}_low", f"{side}_high")
            pairs = child_pairs.join(side_boxes, ["length", side])
        pairs = pairs.filter((F.col("a") <= F.col("b")) & is_within_epsilon).select(
            "length", "a", "b"
        )
    return pairs


def _aggregate_bounding_boxes(
    boxes: DataFrame, interval: Column | str, grid: Grid
) -> DataFrame:
    def aggregate_bound(col_name: str, agg_func: str) -> Column:
        coordinates = ", ".join(
            f"{agg_func}({col_name}[{axis}])" for axis in range(grid.axes)
        )
        return F.expr(f"array({coordinates})").alias(col_name)

    return boxes.groupBy("length", interval).agg(
        aggregate_bound("low", "min"), aggregate_bound("high", "max")
    )


def _fit_principal_axes(vectors: DataFrame, grid: Grid) -> np.ndarray:
    """Fit PCA on a sample and return the axes as orthonormal columns, by descending variance."""
    stride = vectors.count() // grid.sample_size + 1
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(stride)) == 0).limit(
        grid.sample_size
    )
    batches = sample.toArrow().to_batches()
    matrices = [
        unit_vectors(to_matrix(batch["embedding"]))
        for batch in _split_by_length(batches)
    ]
    n_dims = min(
        max((matrix.shape[1] for matrix in matrices), default=0), _MAX_FITTED_COMPONENTS
    )
    n_dims = max(n_dims, grid.axes)
    sample_matrix = np.vstack(
        [
            np.zeros((1, n_dims)),
            *(_pad_or_truncate(matrix, n_dims) for matrix in matrices),
        ]
    )
    centered = sample_matrix - sample_matrix.mean(axis=0)
    return np.linalg.eigh(centered.T @ centered).eigenvectors[:, : -grid.axes - 1 : -1]


def _split_by_length(batches):
    for batch in batches:
        for length in batch["length"].unique():
            yield batch.filter(pc.equal(batch["length"], length))


def _pad_or_truncate(vectors: np.ndarray, n_dims: int) -> np.ndarray:
    return np.pad(vectors[:, :n_dims], [(0, 0), (0, max(n_dims - vectors.shape[1], 0))])


def _project_embeddings(axes: np.ndarray, batches):
    for batch in _split_by_length(batches):
        points = (
            _pad_or_truncate(unit_vectors(to_matrix(batch["embedding"])), len(axes))
            @ axes
        )
        offsets = np.arange(0, points.size + 1, points.shape[1], dtype=np.int32)
        yield batch.append_column(
            "point", pa.ListArray.from_arrays(offsets, points.ravel())
        )


def _join_block_pairs(threshold: float, epsilon: float, batches):
    for batch in batches:
        for row_idx in range(len(batch)):
            left = Block(batch["a_members"][row_idx].values)
            is_same_block = batch["a"][row_idx] == batch["b"][row_idx]
            right = left if is_same_block else Block(batch["b_members"][row_idx].values)
            yield join_blocks(left, right, threshold, epsilon)
