import math

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import queries
from isotherm.llm.embeddings import Grid, near_vector_groups
from isotherm.llm.embeddings.dedup import find_candidate_block_pairs
from tests.llm.support import (
    collect_by_id,
    write_corpus,
    least_reachable,
    read_table_rows,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
] * 2


def table(rows, element_type=pa.float32()):
    ids, vectors = zip(*rows)
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(element_type))}
    )


def brute_force_groups(vectors, threshold=0.95):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    edges = []
    for dimension in set(map(len, valid_vectors.values())):
        ids = [
            vec_id
            for vec_id, vector in valid_vectors.items()
            if len(vector) == dimension
        ]
        matrix = np.float32([valid_vectors[vec_id] for vec_id in ids]).astype(
            np.float64
        )
        norms = np.linalg.norm(matrix, axis=1)
        similar_pairs = np.argwhere(
            matrix @ matrix.T / np.outer(norms, norms) >= threshold
        )
        edges += [(ids[a], ids[b]) for a, b in similar_pairs.tolist() if a != b]
    component_ids = least_reachable(vectors, edges)
    degree = np.bincount([a for a, _ in edges], None, 10**5)
    return {
        vec_id: (degree[vec_id], component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id in vectors
    }


def test_groups_match_brute_force(session, small_dir, tmp_path):
    rng = np.random.default_rng(1)
    sample = np.array(
        [row["embedding"] for row in read_table_rows(small_dir, "embeddings")]
    )
    near_duplicates = sample[rng.integers(0, 20, 300)] + rng.normal(
        0, 0.033, (300, sample.shape[1])
    )
    boundary_vectors = [
        [1.0, 0, 0, 0, 0],
        [19.0, 6, 1, 1, 1],
        [19.0, -6, -1, -1, -1.001],
    ]
    collinear_vectors = [
        *[sample[0].tolist()] * 50,
        (3 * sample[0]).tolist(),
        (-sample[0]).tolist(),
    ]
    vectors = [
        *boundary_vectors,
        *sample.tolist(),
        *near_duplicates.tolist(),
        *collinear_vectors,
        *INVALID_VECTORS,
    ]
    vectors = dict(enumerate(vectors))
    embeddings_table = table([*vectors.items(), (5, vectors[5]), (None, vectors[5])])
    groups_df = queries.embedding_groups(
        session, write_corpus(tmp_path, embeddings=embeddings_table)
    )
    expected = brute_force_groups(vectors)
    assert [expected[vec_id] for vec_id in range(3)] == [
        (1, 0, True),
        (1, 0, False),
        (0, 2, True),
    ]
    assert collect_by_id(groups_df, "n_links", "component_id", "kept") == expected


@pytest.mark.parametrize(
    "grid", [Grid(2, sample_size=50, block_size=40, fan_out=7), Grid(3)]
)
def test_block_pruning_preserves_all_similar_pairs(session, grid):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(1500, 3)).tolist()))
    groups_df = near_vector_groups(
        session.createDataFrame(table(vectors.items())), 0.997, grid
    )
    assert collect_by_id(
        groups_df, "n_links", "component_id", "kept"
    ) == brute_force_groups(vectors, 0.997)


def test_only_neighbouring_blocks_are_paired(session):
    rows = [(8, block, [float(block)], [block + 0.9]) for block in range(9)]
    bounds_df = session.createDataFrame(rows, ["length", "block", "low", "high"])
    pairs = (
        find_candidate_block_pairs(bounds_df, 0.3, Grid(axes=1, fan_out=3))
        .select("a", "b")
        .collect()
    )
    assert sorted(map(tuple, pairs)) == [
        (a, b) for a in range(9) for b in (a, a + 1) if b < 9
    ]


def test_normalization_avoids_overflow_and_underflow(session):
    embeddings_table = table(
        [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (3, [1e300, -1e300])], pa.float64()
    )
    groups_df = near_vector_groups(session.createDataFrame(embeddings_table))
    assert collect_by_id(groups_df, "component_id") == {1: 1, 2: 1, 3: 3}
