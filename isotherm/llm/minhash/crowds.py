"""Exact candidate search for documents in LSH forest buckets too large to enumerate all pairs.

These are large near-duplicate groups, which are already connected at this stage, and documents that
are mostly boilerplate. Only links between components are still needed, so this applies a prefix
filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) to shingles
that occur in more than one component. Documents in the same component are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.minhash.shingles import Similarity
from isotherm.operators.joins import null_safe_join


def build_prefix_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each set by the shingles that could be the rarest one it shares with a match.

    ``sets`` must have a ``component`` column. Two sets can only overlap in their rarest shared
    shingle and more frequent ones, which gives an upper bound, ``reach``, on the other set's size.
    """
    doc_shingles = sets.select(
        "doc_id", "component", "size", F.explode("shingles").alias("shingle")
    )
    is_cross_component = (F.min("component") < F.max("component")).alias("is_bridge")
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("uses"), is_cross_component
    )
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("uses", "shingle")))[
        "shingle"
    ]
    size = F.col("size")
    max_overlap = F.size("bridges") - F.col("place")
    return (
        null_safe_join(
            doc_shingles, shingle_stats.filter("is_bridge"), ["shingle"], "inner"
        )
        .groupBy("doc_id", "component", "size")
        .agg(shingles_by_frequency.alias("bridges"))
        .select("*", F.posexplode("bridges").alias("place", "shingle"))
        .filter(100 * max_overlap.cast("long") >= similarity.percent * size)
        .withColumn("reach", similarity.largest_partner(size, max_overlap))
        .drop("bridges", "place")
    )


def find_cross_component_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all candidate pairs of ``doc_id`` and ``other`` from different components.

    Each set is first joined with per-component size bounds, and then only with the members of the
    components it could match.
    """
    # To be the smaller set of a pair, a set needs a ``reach`` of at least its own size.
    smaller_side = prefixes.filter("reach >= size")
    component_bounds = smaller_side.groupBy(
        "shingle", F.col("component").alias("target")
    ).agg(F.min("size").alias("other_size"), F.max("reach").alias("other_reach"))
    members = smaller_side.select(
        "shingle", "component", "doc_id", "size", "reach"
    ).toDF("shingle", "target", "other", "other_size", "other_reach")
    can_match = "component != target AND other_size <= least(size, reach) AND size <= other_reach"
    candidate_components = null_safe_join(
        prefixes, component_bounds, ["shingle"], "inner"
    ).filter(can_match)
    candidate_components = candidate_components.drop("other_size", "other_reach")
    pairs = null_safe_join(
        candidate_components, members, ["shingle", "target"], "inner"
    )
    return pairs.filter(can_match).select(
        F.greatest("doc_id", "other").alias("doc_id"),
        F.least("doc_id", "other").alias("other"),
    )
