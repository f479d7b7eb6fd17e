"""Find benchmark passages in training documents, also where a few words were changed.

A spaced seed hashes the tokens under the ones of a mask and ignores those under its zeros. The
seeds of documents and benchmark items meet in an equi-join, and the tokens around each hit are
then compared. Everything is plain DataFrame code, and whole documents are never shuffled.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.rows import (
    prepare_documents,
    deduplicate_by_id,
    sanitize_utf8,
    drop_rejected,
)
from isotherm.operators.columns import with_columns_evaluated_once
from isotherm.sources.scratch import ScratchDir

# A seed row has a fixed width of about 250 bytes, so this bounds a broadcast at about 64 MB.
MAX_BROADCAST_SEEDS = 250_000

# A Bloom filter of so many 64-bit words is a broadcast of about 50 MB. Filled with the seeds of one
# pass, it lets fewer than one in a hundred other seeds through.
_BLOOM_FILTER_WORDS = 1 << 20
SEEDS_PER_PASS = 4 * _BLOOM_FILTER_WORDS


def _get_mask_positions(mask: str) -> list[int]:
    return [at for at, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned tokens of which at most ``substitutions`` differ.

    The ``masks`` must be lossless: wherever the substitutions fall, one mask fits between them.
    The first has no gaps, and so also finds the items that are shorter than the window.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self) -> None:
        if (
            "0" in self.masks[0]
            or not self.shortest <= max(map(len, self.masks)) <= self.window
        ):
            raise ValueError(
                "the first mask must be solid, and no mask longer than the window"
            )
        if self.window > 32:
            raise ValueError("the window may have at most 32 tokens")
        placements = [
            {shift + at for at in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(f"no mask avoids substitutions at {changed}")

    @property
    def shortest(self) -> int:
        """The fewest tokens that an item needs in order to be searched for."""
        return len(self.masks[0])

    @property
    def reach(self) -> int:
        """How many tokens before a seed a window that holds it can start."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    seeds_per_pass: int = SEEDS_PER_PASS,
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Every overlap, as ``doc_id``, ``item_id``, ``first_token`` and the fewest ``substitutions``.

    ``benchmark`` has ``item_id`` and ``text``. Tokens are runs of letters, marks and digits in
    lower case. An item shorter than the window must occur whole and unchanged. One shorter than
    the first mask, or null, would match by chance or not at all, and is not searched for. Repeated
    items count once, and items without an id count as one item.

    The benchmark's seeds are counted, and broadcast if there are at most ``broadcast_seeds``. More
    are joined in a shuffle, with one scan of the documents for every ``seeds_per_pass`` of them.
    The overlaps are the same either way.
    """
    scratch = ScratchDir(docs.sparkSession, "decontamination")
    item_seeds = scratch.stage("seeds", _generate_item_seeds(benchmark, rule))
    n_seeds = item_seeds.count()
    passes = max(1, math.ceil(n_seeds / seeds_per_pass))
    doc_seeds = _generate_seeds(docs.select("doc_id", "text"), rule).withColumn(
        "seed_token", F.col("at")
    )
    found = []
    for number in range(passes):
        portion = item_seeds.filter(F.pmod(F.xxhash64("seed"), F.lit(passes)) == number)
        if n_seeds <= broadcast_seeds:
            hits = doc_seeds.join(F.broadcast(portion), "seed")
        else:
            hits = _bloom_filter_seeds(doc_seeds, portion, rule).join(
                portion.hint("merge"), "seed"
            )
        found.append(
            scratch.stage(
                f"overlaps-{number}",
                _aggregate_min_substitutions(_verify_hits(hits, rule)),
            )
        )
    return _aggregate_min_substitutions(reduce(DataFrame.union, found))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Per document: ``contaminated``, the ``item_ids`` found, ``n_overlaps``, ``substitutions``.

    The last is the fewest of any overlap, and null for a clean document. Null and empty texts are
    clean, texts of any length are searched whole, and ids are treated as in ``one_per_id``.
    """
    docs = prepare_documents(docs, F.col("text"))
    leaks = (
        find_benchmark_overlaps(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.count("*").alias("n_overlaps"),
            F.min("substitutions").alias("substitutions"),
        )
    )
    return docs.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("n_overlaps").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("n_overlaps", F.lit(0)).alias("n_overlaps"),
        "substitutions",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The documents that overlap with no benchmark item, with all their columns."""
    docs = deduplicate_by_id(docs)
    return drop_rejected(
        docs, find_benchmark_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    )


def _generate_seeds(rows: DataFrame, rule: OverlapRule) -> DataFrame:
    """A row for each token position ``at`` and each mask that fits there, with its ``seed``.

    The ``tokens`` are hashes. Generated code hands them on by reference, so they cost nothing
    until a row is stored or shuffled.
    """
    words = F.regexp_extract_all(
        F.lower(sanitize_utf8()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    tokens = with_columns_evaluated_once(
        rows, {"tokens": F.transform(words, lambda w: F.xxhash64(w))}
    )
    at = F.col("at")
    seeds = [
        F.when(
            at + len(mask) <= F.size("tokens"),
            F.xxhash64(
                F.lit(number),
                *(F.get("tokens", at + one) for one in _get_mask_positions(mask)),
            ),
        )
        for number, mask in enumerate(rule.masks)
    ]
    positions = tokens.drop("text").select(
        "*", F.posexplode("tokens").alias("at", "token")
    )
    return positions.select("*", F.stack(F.lit(len(seeds)), *seeds).alias("seed"))


def _generate_item_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """The items' seeds, each with the ``context`` that windows around it can cover."""
    at = F.col("at")
    context = [F.get("tokens", at + step) for step in range(-rule.reach, rule.window)]
    seeds = _generate_seeds(benchmark.select("item_id", "text"), rule).dropna(
        subset="seed"
    )
    return seeds.select(
        "seed",
        "item_id",
        F.array(*context).alias("context"),
        F.least(F.size("tokens"), F.lit(rule.window)).alias("width"),
    ).distinct()


def _bloom_filter_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """The seeds that pass a Bloom filter of the items' seeds, with just the tokens around them."""
    word = F.col("seed").bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(seed >> {at} & 63))" for at in (32, 38, 44, 50))
    )
    words = item_seeds.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits"))
    is_likely = (word == F.col("word")) & (bits.bitwiseAND(F.col("bits")) == bits)
    skipped = F.greatest(F.col("at") - rule.reach, F.lit(0))
    return doc_seeds.join(F.broadcast(words), is_likely, "left_semi").select(
        "doc_id",
        "seed",
        "seed_token",
        F.slice("tokens", skipped + 1, rule.reach + rule.window).alias("tokens"),
        (F.col("at") - skipped).alias("at"),
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """The windows around each hit that lie inside both texts and differ in few enough tokens."""
    agreements = [
        F.get("tokens", F.col("at") + (place - rule.reach)) == F.get("context", place)
        for place in range(rule.reach + rule.window)
    ]

    def as_bits(flags: list[Column]) -> Column:
        bits = (
            F.when(flag, 1 << place).otherwise(0) for place, flag in enumerate(flags)
        )
        return reduce(operator.add, bits, F.lit(0).cast("long"))

    def in_window(bits: str) -> Column:
        return F.expr(
            f"bit_count(shiftright({bits}, place) & (shiftleft(1L, width) - 1))"
        )

    compared = with_columns_evaluated_once(
        hits,
        {
            "equal": as_bits(agreements),
            "inside": as_bits([x.isNotNull() for x in agreements]),
        },
    )
    windows = compared.withColumn(
        "place", F.explode(F.lit(list(range(rule.reach + 1))))
    )
    substitutions = F.col("width") - in_window("equal")
    allowed = F.when(F.col("width") == rule.window, rule.substitutions).otherwise(0)
    overlaps = windows.filter(
        (in_window("inside") == F.col("width")) & (substitutions <= allowed)
    )
    return overlaps.select(
        "doc_id",
        "item_id",
        (F.col("seed_token") + F.col("place") - rule.reach).alias("first_token"),
        substitutions.alias("substitutions"),
    )


def _aggregate_min_substitutions(overlaps: DataFrame) -> DataFrame:
    fewest = F.min("substitutions").alias("substitutions")
    return overlaps.groupBy("doc_id", "item_id", "first_token").agg(fewest)
