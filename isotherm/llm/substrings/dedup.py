"""Spark job for exact substring deduplication.

A single suffix array would be many times the size of the corpus. However, two windows can only be
equal if they share an anchor, so the array can be partitioned into small independent parts:

1. Count the anchors. A run with a unique anchor has no duplicates, which filters out most runs.
2. Shuffle the text of the remaining runs, the candidates, by anchor.
3. Sort their suffixes within each partition and emit the first occurrence of each distinct window.
4. Mark every other candidate window as a duplicate.

Hashes are only used for partitioning. Equality is checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm import arrays
from isotherm.llm.rows import (
    prepare_documents,
    deduplicate_by_id,
    split_by_bloom_filter,
    utf8_bytes,
)
from isotherm.llm.substrings import anchors, suffix_sort
from isotherm.operators.joins import null_safe_join
from isotherm.sources.scratch import ScratchDir

MIN_MATCH_BYTES = 100

_BYTES_PER_SORT = 48 * 1024
_RUNS_SCHEMA = "anchor long, doc_id long, at long, weight long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"

Batches = Iterable[pa.RecordBatch]


def repeated_spans(
    docs: DataFrame, length: int = MIN_MATCH_BYTES, skew_threshold: int | None = None
) -> DataFrame:
    """Return ``doc_id`` and duplicate ``spans`` (maximal, end-exclusive byte ranges) per affected document.

    A byte is a duplicate if it lies in a substring of ``length`` bytes that also occurs earlier, in
    the same document or in one with a smaller id. Substrings never cross document boundaries and are
    matched against the original input. Null, empty and shorter texts have no spans. Document ids are
    handled as in ``deduplicate_by_id``.

    An anchor with more than ``skew_threshold`` runs (by default, as many as fit in one sort) is a hot
    key that would overload its task, so each of its windows is partitioned by its own hash instead.
    """
    if not anchors.ANCHOR_BYTES <= length <= anchors.MAX_JOINED_WINDOWS:
        raise ValueError(
            f"length must be from {anchors.ANCHOR_BYTES} to {anchors.MAX_JOINED_WINDOWS}"
        )
    max_runs = (suffix_sort.MAX_BYTES - _BYTES_PER_SORT) // (
        anchors.MAX_JOINED_WINDOWS + 2 * length
    )
    scratch = ScratchDir(docs.sparkSession, "substrings")
    texts = prepare_documents(docs, utf8_bytes())
    candidates = scratch.stage(
        "suspects",
        _find_candidate_runs(texts, length, min(skew_threshold or max_runs, max_runs)),
    )
    candidate_docs, _ = split_by_bloom_filter(texts, candidates)
    segments = candidate_docs.join(candidates, "doc_id").mapInArrow(
        partial(_extract_candidate_segments, length),
        "key long, doc_id long, start long, is_periodic boolean, text binary",
    )
    first_occurrences = (
        segments.repartition("key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(
            partial(_find_first_occurrence_runs, length),
            "doc_id long, start long, windows long",
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("originals"))
    )
    runs = F.arrays_zip(
        F.col("runs.start").alias("start"), F.col("runs.windows").alias("windows")
    )
    joined = candidates.select("doc_id", runs.alias("runs")).join(
        first_occurrences, "doc_id", "left"
    )
    spans = joined.mapInArrow(
        partial(_find_duplicate_spans, length), f"doc_id long, spans {_SPANS_TYPE}"
    )
    return scratch.conclude(spans)


def cut_repeats(docs: DataFrame, length: int = MIN_MATCH_BYTES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``)."""
    duplicates = repeated_spans(docs, length)
    candidate_docs, clean_docs = split_by_bloom_filter(
        prepare_documents(docs, utf8_bytes()), duplicates
    )
    texts = candidate_docs.join(duplicates, "doc_id", "left").unionByName(
        clean_docs, allowMissingColumns=True
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(F.col("text"), spans).alias("kept"),
    )


def drop_repeats(docs: DataFrame, length: int = MIN_MATCH_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text``, preserving all other columns.

    A character that is partly covered by a span is removed entirely, so the text stays valid UTF-8.
    A fully duplicated document is kept with an empty text, and a null text stays null.
    """
    docs = deduplicate_by_id(docs)
    duplicates = repeated_spans(docs, length)
    docs, clean_docs = split_by_bloom_filter(docs, duplicates)
    duplicates = duplicates.selectExpr("doc_id AS cut_id", "spans AS spans")
    data = docs["text"].cast("binary")
    deduped = _remove_spans(
        data,
        F.transform(
            duplicates["spans"], lambda span: _align_to_utf8_boundaries(data, span)
        ),
    )
    text = F.when(duplicates["spans"].isNull(), docs["text"]).otherwise(
        deduped.cast("string")
    )
    joined = docs.join(duplicates, docs["doc_id"] == duplicates["cut_id"], "left")
    return (
        joined.withColumn("text", text)
        .drop(duplicates["cut_id"], duplicates["spans"])
        .union(clean_docs)
    )


def _find_candidate_runs(
    texts: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    """Return each document's ``runs`` whose anchor is selected more than once in the corpus."""
    # Recomputing the runs is cheaper than persisting them.
    runs = texts.mapInArrow(partial(_runs, length), _RUNS_SCHEMA)
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 1")
        .select("anchor", (F.col("total") > skew_threshold).alias("is_crowded"))
    )
    run = F.struct(
        F.expr("shiftright(at, 16)").alias("start"),
        F.expr("shiftright(at & 65535, 1)").alias("windows"),
        F.expr("at & 1 = 1").alias("is_periodic"),
        "anchor",
        "is_crowded",
    )
    candidates = null_safe_join(runs, repeated_anchors, ["anchor"], "inner")
    return candidates.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))


def _runs(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchored run.

    These are the job's most numerous rows, so start, window count and periodicity are bit-packed
    into ``at``.
    """
    for batch in arrays.rebatch_by_bytes(batches, arrays.MEGABYTE):
        runs = anchors.find_anchored_runs(
            *arrays.get_bytes_and_offsets(batch["text"]), length
        )
        columns = {
            "anchor": runs.anchor,
            "doc_id": batch["doc_id"].to_numpy()[runs.document],
            "at": runs.start << 16 | runs.windows << 1 | (runs.weight > 1),
            "weight": np.minimum(runs.weight, 2),
        }
        yield pa.record_batch(columns)


def _extract_candidate_segments(
    length: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the text segments of the candidate runs.

    Later copies cannot contain a first occurrence, so each batch is deduplicated before the shuffle.
    """
    for batch in arrays.rebatch_by_bytes(batches, 4 * arrays.MEGABYTE):
        data, offsets = arrays.get_bytes_and_offsets(batch["text"])
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        doc_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
        start, n_windows = arrays.to_numpy_columns(runs, "start", "windows")
        columns = {
            "key": runs["anchor"],
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "is_periodic": runs["is_periodic"],
            "text": _slice_bytes(
                data, offsets[doc_idx] + start, n_windows + length - 1
            ),
            "is_crowded": runs["is_crowded"],
        }
        corpus_order = [("doc_id", "ascending"), ("start", "ascending")]
        segments = _deduplicate_segments(pa.record_batch(columns).sort_by(corpus_order))
        is_skewed = segments["is_crowded"]
        segments = segments.drop_columns("is_crowded")
        yield segments.filter(pc.invert(is_skewed))
        for skewed_batch in arrays.rebatch_by_bytes(
            [segments.filter(is_skewed)], 8 * arrays.MEGABYTE // length
        ):
            yield _deduplicate_segments(_explode_windows(skewed_batch, length))


def _explode_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = arrays.get_bytes_and_offsets(segments["text"])
    n_windows = np.diff(offsets) - length + 1
    segment_idx = np.repeat(np.arange(len(segments)), n_windows)
    window_idx = arrays.positions_in_sequence(n_windows)
    starts = offsets[segment_idx] + window_idx
    columns = {
        "key": anchors.hash_substrings(arrays.sliding_uint64(data), starts, length),
        "doc_id": segments["doc_id"].take(segment_idx),
        "start": segments["start"].to_numpy()[segment_idx] + window_idx,
        "is_periodic": np.zeros(len(starts), bool),
        "text": _slice_bytes(data, starts, length),
    }
    return pa.record_batch(columns)


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    content = data.tobytes()
    ranges = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([content[start:end] for start, end in ranges], pa.binary())


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first segment for each distinct text.

    Dictionary codes are assigned in order of appearance, so their running maximum increases exactly
    at each first occurrence.
    """
    codes = segments["text"].dictionary_encode().indices.to_numpy()
    return segments.filter(arrays.is_run_start(np.maximum.accumulate(codes)))


def _find_first_occurrence_runs(
    length: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows from segments sorted by key, then corpus order."""
    for segments in _rebatch_by_key(batches):
        key, doc_id, start, is_periodic = arrays.to_numpy_columns(
            segments, "key", "doc_id", "start", "is_periodic"
        )
        is_group_start = arrays.is_run_start(key)
        is_unique = is_group_start & np.append(is_group_start[1:], True) & ~is_periodic
        n_windows = (
            pc.binary_length(segments["text"]).to_numpy().astype(np.int64) - length + 1
        )
        full_runs = pa.record_batch(
            {"doc_id": doc_id, "start": start, "windows": n_windows}
        )
        yield full_runs.filter(is_unique)

        rows_to_sort = np.flatnonzero(~is_unique)
        data, offsets = arrays.get_bytes_and_offsets(
            segments["text"].take(rows_to_sort)
        )
        group_bounds = np.append(
            np.flatnonzero(is_group_start[rows_to_sort]), len(rows_to_sort)
        )
        first_positions = [np.empty(0, np.int64)]
        for chunk in arrays.slice_by_size(
            np.diff(offsets[group_bounds]), _BYTES_PER_SORT
        ):
            bounds = offsets[group_bounds[chunk.start] : group_bounds[chunk.stop] + 1]
            base = bounds[0]
            text = data[bounds[0] : bounds[-1]]
            first_positions.append(
                base + suffix_sort.first_occurrences(text, bounds - base, length)
            )
        positions = np.concatenate(first_positions)
        run_starts = np.flatnonzero(
            arrays.is_run_start(positions - np.arange(len(positions)))
        )
        row_idx = np.searchsorted(offsets, positions[run_starts], "right") - 1
        columns = {
            "doc_id": doc_id[rows_to_sort[row_idx]],
            "start": start[rows_to_sort[row_idx]]
            + positions[run_starts]
            - offsets[row_idx],
            "windows": np.diff(run_starts, append=len(positions)),
        }
        yield pa.record_batch(columns)


def _rebatch_by_key(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch segments so that no key spans two batches, deduplicating them while streaming."""
    carryover = []
    for batch in batches:
        segments = _deduplicate_segments(pa.concat_batches([*carryover, batch]))
        keys = segments["key"].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        carryover = [segments[last_group_start:]]
        if last_group_start:
            yield segments[:last_group_start]
    yield from carryover


def _find_duplicate_spans(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Use a sweep line to find the byte spans of candidate windows that are not first occurrences."""
    for batch in batches:
        points, deltas = [], []
        for name, sign in (("runs", 1), ("originals", -1)):
            runs = pa.RecordBatch.from_struct_array(batch[name].flatten())
            start, n_windows = arrays.to_numpy_columns(runs, "start", "windows")
            start = pc.list_parent_indices(batch[name]).to_numpy() << 32 | start
            points += [start, start + n_windows]
            deltas += [
                np.full(len(start), sign, np.int8),
                np.full(len(start), -sign, np.int8),
            ]
        order = np.argsort(points := np.concatenate(points), kind="stable")
        points = points[order]
        coverage = np.cumsum(np.concatenate(deltas)[order], dtype=np.int8)
        duplicate_idx = np.flatnonzero((coverage[:-1] > 0) & (points[:-1] < points[1:]))
        if not len(duplicate_idx):
            continue
        start = points[duplicate_idx]
        end = points[duplicate_idx + 1] + length - 1
        has_gap = start[1:] > end[:-1]
        start = start[np.append(True, has_gap)]
        end = end[np.append(has_gap, True)]
        first_span_idx = np.flatnonzero(arrays.is_run_start(start >> 32))
        spans = pa.record_batch({"start": start & 0xFFFFFFFF, "end": end & 0xFFFFFFFF})
        offsets = np.append(first_span_idx, len(start)).astype(np.int32)
        spans_per_doc = pa.ListArray.from_arrays(offsets, spans.to_struct_array())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(start[first_span_idx] >> 32),
                "spans": spans_per_doc,
            }
        )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the bytes in ``spans`` removed."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _align_to_utf8_boundaries(data: Column, span: Column) -> Column:
    """Expand the span to the nearest UTF-8 character boundaries."""

    def align_offset(offset: Column, direction: int) -> Column:
        positions = [offset + direction * step for step in range(4)]
        continuation_flags = [
            F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in positions
        ]
        return F.coalesce(
            *(F.when(~flag, pos) for pos, flag in zip(positions, continuation_flags)),
            offset,
        )

    return F.struct(
        align_offset(span["start"], -1).alias("start"),
        align_offset(span["end"], 1).alias("end"),
    )
