"""Spark job that groups near-duplicate documents and keeps one per group.

1. Compute each document's shingle set fingerprint and LSH labels, and deduplicate identical sets.
2. Generate candidate pairs with the LSH forest. Verify each document's top candidates on the full
   shingle sets, which connects most groups with about one comparison per member.
3. Of the remaining candidates, including those from an exact search of oversized buckets, verify
   only the pairs that would merge two groups.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm import arrays
from isotherm.llm.components import connected_components
from isotherm.llm.minhash import crowds
from isotherm.llm.minhash.forest import CROWDED, UNDER_ELDEST, Forest
from isotherm.llm.minhash.shingles import Similarity, shingle_sets
from isotherm.llm.rows import (
    prepare_documents,
    deduplicate_by_id,
    only,
    split_by_bloom_filter,
    utf8_bytes,
    drop_rejected,
)
from isotherm.operators.joins import null_safe_join
from isotherm.operators.ranking import top_per_group
from isotherm.sources.scratch import ScratchDir

_BLOCK_BYTES = arrays.MEGABYTE // 2
_INITIAL_CHECKS = 2


def near_copy_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), forest: Forest = Forest()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split into words on ASCII whitespace, with only A-Z lowercased. Each connected component
    is identified by its minimum id, and that document is kept. Text that is null or has no words is
    never linked. Texts are never truncated, and ids are handled as in ``deduplicate_by_id``.

    There are no false positives. A link can only be missed if its two sets share a root in fewer
    than two trees. With the defaults, that probability is 8e-5 at similarity 0.75 and 1e-6 at 0.8.
    """
    scratch = ScratchDir(docs.sparkSession, "near-copies")
    texts = prepare_documents(docs, utf8_bytes())
    schema = "doc_id long, size long, fingerprint binary, labels array<long>"
    signatures = scratch.stage(
        "signed",
        texts.mapInArrow(partial(_compute_signatures, similarity, forest), schema),
    )
    duplicates = scratch.stage("copies", _find_duplicate_sets(signatures))
    distinct_signatures = drop_rejected(signatures.filter("size > 0"), duplicates)
    components = _find_duplicate_components(
        scratch, texts, forest.scan(distinct_signatures, similarity), similarity
    )

    members = signatures.select("doc_id", "size").join(duplicates, "doc_id", "left")
    members = members.withColumn("node", F.coalesce("original", "doc_id"))
    component_id = F.coalesce("least", "node")
    groups = members.join(components, "node", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )
    return scratch.conclude(groups)


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity(), forest: Forest = Forest()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_id(docs)
    return drop_rejected(
        docs, near_copy_groups(docs, similarity, forest).filter("NOT kept")
    )


def _find_duplicate_components(
    scratch: ScratchDir, texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute connected components of the distinct shingle sets from the LSH forest candidates."""
    pair_counts = candidates.groupBy("doc_id", "other").agg(
        F.count_if(F.col("kind") == UNDER_ELDEST).alias("votes"),
        F.count_if(F.col("kind") == CROWDED).alias("crowded_trees"),
    )
    # A pair that shares two roots but is not a candidate is in an oversized bucket in both trees.
    pair_counts = scratch.stage(
        "tallies", pair_counts.filter("doc_id != other OR crowded_trees > 1")
    )
    sets = only(texts, _explode_pair_ids(pair_counts)).mapInArrow(
        partial(_compute_shingle_sets, similarity),
        "doc_id long, size long, shingles array<long>",
    )
    sets = scratch.stage("sets", sets)

    order_by = [F.desc("votes"), F.asc("other")]
    top_candidates = top_per_group(
        pair_counts.filter("votes > 0"), ["doc_id"], order_by, _INITIAL_CHECKS
    )
    initial_components = connected_components(
        _verify_candidate_pairs(top_candidates, sets, similarity)
    )

    oversized_bucket_sets = only(sets, pair_counts.filter("doc_id = other"))
    prefixes = crowds.build_prefix_index(
        _with_component(oversized_bucket_sets, initial_components, "doc_id"), similarity
    )
    prefix_pairs = crowds.find_cross_component_pairs(
        scratch.stage("prefixes", prefixes)
    )
    pairs = _with_component(
        pair_counts, initial_components, "doc_id"
    ).withColumnRenamed("component", "own")
    cross_component_pairs = _with_component(pairs, initial_components, "other").filter(
        "own != component"
    )
    remaining_pairs = (
        cross_component_pairs.select("doc_id", "other").union(prefix_pairs).distinct()
    )
    remaining_pairs = scratch.stage("remaining", remaining_pairs)
    candidate_sets, _ = split_by_bloom_filter(sets, _explode_pair_ids(remaining_pairs))
    return connected_components(
        initial_components.union(
            _verify_candidate_pairs(remaining_pairs, candidate_sets, similarity)
        )
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("doc_id", "other")).alias("doc_id"))


def _find_duplicate_sets(signatures: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as an ``original`` that has a smaller id."""
    fingerprints = signatures.filter("size > 0").select("doc_id", "fingerprint")
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("members")
    )
    duplicates = null_safe_join(
        fingerprints, originals.filter("members > 1"), ["fingerprint"], "inner"
    )
    return duplicates.filter("doc_id > original").select("doc_id", "original")


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    joined = null_safe_join(df, components.toDF(node_col, "least"), [node_col])
    return joined.withColumn("component", F.coalesce("least", node_col)).drop("least")


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""
    other_sets = sets.toDF("other", "other_size", "other_shingles")
    joined = (
        pairs.select("doc_id", "other").join(sets, "doc_id").join(other_sets, "other")
    )
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles"))
    is_linked = F.col("other_size") <= similarity.largest_partner(
        F.col("size"), intersection_size
    )
    return joined.filter(is_linked).select("doc_id", "other")


def _compute_signatures(similarity: Similarity, forest: Forest, batches):
    for batch in arrays.rebatch_by_bytes(batches, _BLOCK_BYTES):
        sets = list(shingle_sets(batch["text"], similarity.words))
        columns = {
            "doc_id": batch["doc_id"],
            "size": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.sha256(shingles).digest()[:16] for shingles in sets
            ],
            "labels": _to_list_array(forest.labels(sets)),
        }
        yield pa.record_batch(columns)


def _compute_shingle_sets(similarity: Similarity, batches):
    for batch in arrays.rebatch_by_bytes(batches, _BLOCK_BYTES):
        sets = list(shingle_sets(batch["text"], similarity.words))
        sizes = [len(shingles) for shingles in sets]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "size": sizes, "shingles": _to_list_array(sets)}
        )


def _to_list_array(rows) -> pa.Array:
    offsets = arrays.lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
