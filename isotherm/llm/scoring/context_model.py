"""Train the context-mixing model on a full corpus and score documents with it.

A compressor learns online from a single sequential stream. Here the predictors' counts, which are
independent of input order, are first aggregated over all training text. The mixer is then trained
online on many bounded shards in parallel, and the resulting parameters are averaged. Scoring does
not update the model, so a document's score is independent of which others are scored, or in what
order.

The n-gram counts grow with the corpus, so they are kept in a table. N-grams are sharded by the
three bytes preceding their last byte, so a shard holds all counts for its contexts of three or more
bytes. Only the lower-order predictors are broadcast, and their size is bounded by the alphabet.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from isotherm.llm import arrays
from isotherm.llm.rows import prepare_documents, utf8_bytes
from isotherm.llm.scoring.frequent import most_frequent_filter
from isotherm.llm.scoring.mixing import (
    MAX_ORDER,
    NUM_PREDICTORS,
    Mixer,
    Predictor,
    extract_grams,
)
from isotherm.llm.scoring.tokens import token_bytes
from isotherm.llm.workers import WorkerSingleton
from isotherm.operators.joins import null_safe_join
from isotherm.sources.scratch import ScratchDir

GRAMS_PER_SHARD = 100_000

# Maximum number of n-grams in the broadcast cost table, at 12 bytes per entry.
MAX_FREQUENT_GRAMS = 1 << 20

_MIN_SHARDED_ORDER = 3
_GRAMS_PER_STEP = 256
_GRAM_BATCH_SIZE = 2048
_HASH_INDEX_BITS = 22


@dataclass(frozen=True)
class ContextModel:
    """N-gram counts (``grams``), low-order predictors (``short``) and trained mixer parameters."""

    grams: DataFrame
    short: Broadcast
    parameters: np.ndarray
    grams_per_shard: int

    @classmethod
    def train(
        cls, docs: DataFrame, grams_per_shard: int = GRAMS_PER_SHARD
    ) -> ContextModel:
        """Train on every byte of every row. With empty input, each bit has probability 0.5."""
        if grams_per_shard < 1:
            raise ValueError("grams_per_shard must be positive")
        spark = docs.sparkSession
        partial_counts = docs.select(utf8_bytes().alias("text")).mapInArrow(
            _count_grams, "gram long, n long"
        )
        gram_counts = ScratchDir(spark, "context-model").stage(
            "grams", _sum_gram_counts(partial_counts)
        )
        low_order = spark.sparkContext.broadcast(
            _build_low_order_predictors(gram_counts)
        )
        parameters = _fit_mixer_parameters(
            _group_by_shard(gram_counts, grams_per_shard), low_order
        )
        return cls(gram_counts, low_order, parameters, grams_per_shard)

    def score(
        self, docs: DataFrame, max_frequent_grams: int = MAX_FREQUENT_GRAMS
    ) -> DataFrame:
        """Return each document's ``doc_id``, log10 probability ``score`` and ``bits_per_byte``.

        Both metrics use the text as normalized by ``token_bytes``, so a null or empty text is
        scored on its end marker alone. Up to ``max_frequent_grams`` n-grams are looked up map-side
        and the rest through a join; the result is the same either way. Ids are handled as in
        ``deduplicate_by_id``.
        """
        spark = docs.sparkSession
        scratch = ScratchDir(spark, "context-scores")
        frequent_grams = self.grams.filter(
            most_frequent_filter(self.grams, "n", max_frequent_grams)
        )
        frequent_costs = self._priced(frequent_grams).toArrow()
        cost_table = WorkerSingleton(
            spark,
            _GramCostTable,
            _grams(frequent_costs),
            frequent_costs["bits"].to_numpy(),
        )
        partial_scores = prepare_documents(docs, utf8_bytes()).mapInArrow(
            lambda batches: _score_frequent_grams(cost_table.get(), batches),
            "doc_id long, n_bytes long, bits double, others array<long>",
        )
        partial_scores = scratch.stage("partly", partial_scores)

        rare_grams = partial_scores.select("doc_id", F.explode("others").alias("gram"))
        distinct_rare_grams = scratch.stage(
            "wanted", rare_grams.select("gram").distinct()
        )
        rare_costs = null_safe_join(
            rare_grams,
            scratch.stage("rare", self._priced(distinct_rare_grams)),
            ["gram"],
            "inner",
        )
        all_costs = partial_scores.drop("others").union(
            rare_costs.select("doc_id", F.lit(0), "bits")
        )
        scores = all_costs.groupBy("doc_id").agg(
            (-F.sum("bits") * math.log10(2)).alias("score"),
            (F.sum("bits") / F.sum("n_bytes")).alias("bits_per_byte"),
        )
        return scratch.conclude(scores)

    def _priced(self, query_grams: DataFrame) -> DataFrame:
        """Compute the cost in ``bits`` of each distinct ``gram``.

        Query n-grams are routed to their shards with a count of 0 to tell them from training rows.
        """
        low_order = self.short
        parameters = self.parameters

        def score_shard(shard):
            predictors = _build_shard_predictors(low_order.value, shard)
            mixer = Mixer(parameters)
            grams = _grams(shard)[shard["n"].to_numpy() == 0]
            bits = np.empty(len(grams), np.float32)
            for start in range(0, len(grams), _GRAM_BATCH_SIZE):
                batch_slice = slice(start, start + _GRAM_BATCH_SIZE)
                bits[batch_slice] = mixer.bits(predictors, grams[batch_slice])
            return pa.table({"gram": grams.view(np.int64), "bits": bits})

        all_grams = self.grams.union(query_grams.select("gram", F.lit(0)))
        return _group_by_shard(all_grams, self.grams_per_shard).applyInArrow(
            score_shard, "gram long, bits float"
        )


class _GramCostTable:
    """A lookup table of n-gram costs in bits, using a hash index with a binary search fallback."""

    def __init__(self, grams: np.ndarray, bits: np.ndarray):
        sort_idx = np.argsort(grams)
        self._grams = np.append(grams[sort_idx], np.uint64(np.iinfo(np.uint64).max))
        self._bits = np.append(bits[sort_idx], np.float32(0))
        self._hints = np.zeros(1 << _HASH_INDEX_BITS, np.int32)
        self._hints[self._places(self._grams)] = np.arange(len(self._grams))

    def bits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's cost (0 if missing) and the indices of the missing n-grams."""
        table_idx = self._hints.take(self._places(grams))
        fallback_idx = np.flatnonzero(self._grams.take(table_idx) != grams)
        table_idx[fallback_idx] = np.searchsorted(self._grams, grams[fallback_idx])
        missing_idx = fallback_idx[
            self._grams[table_idx[fallback_idx]] != grams[fallback_idx]
        ]
        table_idx[missing_idx] = -1
        return self._bits.take(table_idx), missing_idx

    def _places(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15) >> 64 - _HASH_INDEX_BITS).view(
            np.int64
        )


def _count_grams(batches):
    for batch in arrays.rebatch_by_bytes(batches, 8 * arrays.MEGABYTE):
        grams = extract_grams(*token_bytes(batch["text"])).view(np.int64)
        grams.sort()
        run_starts = np.flatnonzero(arrays.is_run_start(grams))
        yield pa.record_batch(
            {"gram": grams[run_starts], "n": np.diff(run_starts, append=len(grams))}
        )


def _score_frequent_grams(cost_table: _GramCostTable, batches):
    """Sum each document's frequent n-gram costs into ``bits`` and list the rest in ``others``."""
    for batch in arrays.rebatch_by_bytes(batches, arrays.MEGABYTE):
        data, offsets = token_bytes(batch["text"])
        grams = extract_grams(data, offsets)
        bits, missing_idx = cost_table.bits(grams)
        missing_offsets = np.searchsorted(missing_idx, offsets).astype(np.int32)
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets).astype(np.int64),
            "bits": arrays.sum_per_sequence(bits, offsets),
            "others": pa.ListArray.from_arrays(
                missing_offsets, grams[missing_idx].view(np.int64)
            ),
        }
        yield pa.record_batch(columns)


def _sum_gram_counts(grams: DataFrame) -> DataFrame:
    return grams.groupBy("gram").agg(F.sum("n").alias("n"))


def _group_by_shard(grams: DataFrame, grams_per_shard: int) -> GroupedData:
    """Group n-grams into shards by the hash of their 3-byte context.

    Skew is bounded: even the most frequent context has at most 2**24 distinct n-grams.
    """
    context = (
        F.shiftright("gram", 8 * (MAX_ORDER - _MIN_SHARDED_ORDER))
        % 256**_MIN_SHARDED_ORDER
    )
    num_shards = grams.count() // grams_per_shard + 1
    return grams.withColumn(
        "shard", F.pmod(F.xxhash64(context), F.lit(num_shards))
    ).groupBy("shard")


def _grams(table: pa.Table) -> np.ndarray:
    return table["gram"].to_numpy().view(np.uint64)


def _build_low_order_predictors(grams: DataFrame) -> list[tuple]:
    """Build the predictors shared by all shards.

    They need only the last three bytes of each n-gram, so at most 2**24 counts are collected.
    """
    suffix = F.col("gram").bitwiseAND(-(256 ** (NUM_PREDICTORS - _MIN_SHARDED_ORDER)))
    suffix_counts = _sum_gram_counts(grams.withColumn("gram", suffix)).toArrow()
    return [
        tuple(predictor)
        for predictor in _build_predictors_from_counts(
            suffix_counts, range(_MIN_SHARDED_ORDER)
        )
    ]


def _build_shard_predictors(low_order: list[tuple], shard: pa.Table) -> list[Predictor]:
    """Build the predictors of all orders for the n-grams in one shard."""
    return [
        *map(Predictor._make, low_order),
        *_build_predictors_from_counts(shard, range(len(low_order), NUM_PREDICTORS)),
    ]


def _build_predictors_from_counts(counts: pa.Table, orders: range) -> list[Predictor]:
    return [
        Predictor.of(order, _grams(counts), counts["n"].to_numpy()) for order in orders
    ]


def _fit_mixer_parameters(shards: GroupedData, low_order: Broadcast) -> np.ndarray:
    """Train one mixer per shard and average their parameters.

    Hashes determine each n-gram's shard and training order, so input partitioning and row order do
    not affect the result.
    """

    def train_shard(shard):
        predictors = _build_shard_predictors(low_order.value, shard)
        mixer = Mixer()
        grams = _grams(shard)
        counts = shard["n"].to_numpy()
        shuffled_idx = np.argsort(arrays.hash_uint64(grams))
        for batch_idx in np.array_split(
            shuffled_idx, len(shuffled_idx) // _GRAMS_PER_STEP + 1
        ):
            mixer.learn(predictors, grams[batch_idx], counts[batch_idx])
        return pa.table(
            {"number": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    shard_parameters = shards.applyInArrow(train_shard, "number long, value float")
    means = (
        shard_parameters.groupBy("number").agg(F.avg("value").alias("value")).toArrow()
    )
    parameters = Mixer().parameters
    parameters[means["number"].to_numpy()] = means["value"].to_numpy()
    return parameters
