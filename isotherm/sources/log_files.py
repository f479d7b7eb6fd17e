"""Tail log files that are still being written.

Each file has a number and a checkpointed offset, and only bytes past that offset are read. A
line's ``entry_id`` combines its file number and line number, so IDs increase in file order and
stay the same when a line is reprocessed after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.operators.ranking import ascending, with_row_number
from isotherm.schemas import LONG, STRING, build_schema
from isotherm.session import get_parallelism, register_pickle_by_value
from isotherm.sources.files import resolve_arrow_path, get_file_sizes
from isotherm.sources.keyed import KeyedTable
from isotherm.sources.scratch import cached, materialize

register_pickle_by_value(__name__)

SLICE_BYTES = 32 * 1024 * 1024

_LINES_PER_FILE = 2**36

# Per-file checkpoint: size at the last read, end offset of the last complete line, and lines read.
_PROGRESS_SCHEMA = build_schema(
    path=STRING, file_no=LONG, size=LONG, position=LONG, lines=LONG
)


def line_no(entry_id: Column) -> Column:
    """Return an entry's 1-based line number within its file."""
    return entry_id % _LINES_PER_FILE


class LogFiles:
    """Incremental reader for a directory or glob, checkpointed in the table at ``progress_path``.

    Only newline-terminated lines are read. A truncated file is treated as a new file.
    """

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        progress_path: str,
        slice_bytes: int = SLICE_BYTES,
    ):
        self._spark = spark
        self._pattern = pattern
        self._slice_bytes = slice_bytes
        single_partition = F.lit(0).alias("part")
        newest_by = ["file_no", "size"]
        self.progress = KeyedTable(
            spark,
            progress_path,
            _PROGRESS_SCHEMA,
            ["path"],
            single_partition,
            newest_by,
        )

    def read_on(self, process_batch: Callable[[DataFrame], None], version: int) -> None:
        """Pass new lines to ``process_batch``, committing the offsets only after it succeeds."""
        pending_df = self._grown(version)
        if pending_df.isEmpty():
            return
        start_offsets = F.sequence(
            "position", F.col("size") - 1, F.lit(self._slice_bytes).cast("long")
        )
        slices_df = pending_df.withColumn("start", F.explode(start_offsets))
        slices_df = slices_df.withColumn(
            "stop", F.least(F.col("start") + self._slice_bytes, "size")
        )
        schema = "file_no long, start long, number long, end long, line binary"
        repartitioned_df = slices_df.repartition(get_parallelism(self._spark))
        end_offset = F.max("end").alias("end")
        with cached(repartitioned_df.mapInArrow(_read_slices, schema)) as lines_df:
            slice_stats_df = lines_df.groupBy("file_no", "start").agg(
                F.count("*").alias("new"), end_offset
            )
            process_batch(
                _assign_entry_ids(lines_df, slice_stats_df.join(pending_df, "file_no"))
            )
            file_stats_df = slice_stats_df.groupBy("file_no").agg(
                F.sum("new").alias("new"), end_offset
            )
            progress_updates = {
                "position": F.coalesce("end", "position"),
                "lines": F.col("lines") + F.coalesce("new", F.lit(0)),
            }
            self.progress.upsert(
                pending_df.join(file_stats_df, "file_no", "left").withColumns(
                    progress_updates
                ),
                version,
            )

    def _grown(self, version: int) -> DataFrame:
        """Return the progress rows of files with unread data, updated with their current ``size``."""
        file_sizes = get_file_sizes(self._spark, self._pattern)
        listing = {
            "path": pa.array(file_sizes, pa.string()),
            "now": pa.array(file_sizes.values(), pa.int64()),
        }
        progress_df = self.progress.read()
        current_size = F.col("now")
        files_df = self._spark.createDataFrame(pa.table(listing)).join(
            progress_df, "path", "left"
        )
        changed_df = materialize(
            files_df.filter(~current_size.eqNullSafe(F.col("size")))
        )
        pending_df = changed_df.filter(current_size > F.col("size"))
        new_files_df = changed_df.filter("size IS NULL OR now < size")
        if not new_files_df.isEmpty():
            max_file_no = progress_df.agg(F.max("file_no")).first()[0] or 0
            initial_progress = {
                name: F.lit(0).cast("long") for name in ("size", "position", "lines")
            }
            new_files_df = with_row_number(
                new_files_df, ascending("path"), kind="long"
            ).withColumns(initial_progress)
            new_files_df = new_files_df.withColumn(
                "file_no", F.col("row_no") + max_file_no
            ).drop("row_no")
            # Persist file numbers before using them in entry IDs, so a restart cannot change them.
            self.progress.upsert(new_files_df, version)
            pending_df = pending_df.unionByName(new_files_df.filter(current_size > 0))
        return pending_df.withColumn("size", current_size).drop("now")


def _assign_entry_ids(lines_df: DataFrame, slices_df: DataFrame) -> DataFrame:
    cumulative_lines = F.sum("new").over(Window.partitionBy("file_no").orderBy("start"))
    base_id = (
        F.col("file_no") * _LINES_PER_FILE
        + F.col("lines")
        + cumulative_lines
        - F.col("new")
    )
    slices_df = slices_df.select("file_no", "start", "path", base_id.alias("before"))
    # Broadcast the slices (one small row each); Spark cannot estimate that and would shuffle the lines.
    return lines_df.join(F.broadcast(slices_df), ["file_no", "start"]).select(
        (F.col("before") + F.col("number")).alias("entry_id"),
        F.substring_index("path", "/", -1).alias("source_file"),
        F.make_valid_utf8(F.col("line").cast("string")).alias("raw_line"),
    )


def _read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_slice in batch.to_pylist():
            if records := list(_iter_slice_lines(file_slice)):
                end_offsets, lines = zip(*records)
                columns = {
                    name: pa.repeat(file_slice[name], len(lines))
                    for name in ("file_no", "start")
                }
                line_numbers = list(range(1, len(lines) + 1))
                yield pa.record_batch(
                    {
                        **columns,
                        "number": line_numbers,
                        "end": end_offsets,
                        "line": lines,
                    }
                )


def _iter_slice_lines(file_slice: dict) -> Iterator[tuple[int, bytes]]:
    """Yield ``(end_offset, line)`` for each complete line starting in a slice, minus its newline."""
    filesystem, path = resolve_arrow_path(file_slice["path"])
    with BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
        offset = file_slice["start"]
        if offset > file_slice["position"]:
            file.seek(offset - 1)
            offset += len(file.readline()) - 1
        file.seek(offset)
        while offset < file_slice["stop"] and (
            line := file.readline(file_slice["size"] - offset)
        ).endswith(b"\n"):
            offset += len(line)
            yield offset, line[:-1].removesuffix(b"\r")
