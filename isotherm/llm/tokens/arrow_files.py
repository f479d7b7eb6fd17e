"""Store token ids in Arrow IPC files for zero-copy random access during training.

Token ids are concatenated in ``doc_id`` order and split into fixed-length sequences. Each row of a
file holds one sequence:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids`` and ``doc_starts``: the ids and offsets of the documents that start in the sequence.

Every record batch in a file except the last has the same number of rows, so any sequence can be
located directly from the footer. File names sort in corpus order and are listed in
``manifest.parquet``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import to_binary_array, rebatch_by_bytes
from isotherm.llm.rows import prepare_documents, sanitize_utf8
from isotherm.llm.tokens.encoding import ID_TYPE, broadcast_encoder
from isotherm.llm.tokens.words import BLOCK_BYTES
from isotherm.session import get_parallelism
from isotherm.sources.files import resolve_arrow_path, names, qualify_path

_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file size settings. A file rolls over after the input batch that reaches ``tokens_per_file``."""

    sequence_length: int = 2048
    sequences_per_batch: int = 512
    tokens_per_file: int = 1 << 28

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.sequences_per_batch, self.tokens_per_file)
            < 1
        ):
            raise ValueError("all sizes of a layout must be positive")


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each document, append ``eos_id`` and write the token ids to a new or empty ``output_dir``.

    A null or empty text produces only the EOS token, and a long text spans as many sequences as
    needed. Document ids are handled as in ``deduplicate_by_id``. Empty input produces an empty manifest.

    Each task writes its own ``doc_id`` range. A file is renamed to its final path only once complete,
    and the manifest is committed last, so task retries and executor loss cannot corrupt the output.
    """
    spark = docs.sparkSession
    if names(spark, output_dir):
        raise ValueError(f"{output_dir} is not empty")
    encoder = broadcast_encoder(spark, tokenizer_file, eos_id)
    base_path = qualify_path(spark, output_dir)

    def write_partition(batches):
        id_type = np.uint16 if encoder.get().greatest_id < 1 << 16 else np.uint32
        encoded_batches = (
            (batch["doc_id"].to_numpy(), *encoder.get().encode(batch["text"]))
            for batch in rebatch_by_bytes(batches, BLOCK_BYTES)
        )
        for file_idx, first_batch in enumerate(encoded_batches):
            name = f"part-{TaskContext.get().partitionId():07}-{file_idx:05}.arrow"
            counts = _write_file(
                f"{base_path}/{name}",
                chain([first_batch], encoded_batches),
                id_type,
                layout,
            )
            yield pa.RecordBatch.from_pylist([{"file": name, **counts}])

    sorted_docs = prepare_documents(docs, sanitize_utf8()).orderBy("doc_id")
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest.parquet"
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``n_documents``, ``n_tokens`` and the global token offset ``start`` of each ``file``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{input_dir}/manifest.parquet"
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    return manifest.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Padding does not count towards ``start``.
    """
    base_path = qualify_path(spark, input_dir)

    def read_partition(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{base_path}/{entry['file']}") as file:
                yield from file.documents(entry["start"])

    manifest = read_manifest(spark, input_dir).repartition(get_parallelism(spark))
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str):
        filesystem, path = resolve_arrow_path(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._rows_per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return (
            last_batch_idx * self._rows_per_batch
            + self._reader.get_batch(last_batch_idx).num_rows
        )

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of the token ids and attention mask of the sequence at ``index``."""
        batch_idx, row_idx = divmod(index, self._rows_per_batch)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents as record batches with the ``read_documents`` schema."""
        doc_ids = np.empty(0, np.int64)
        offsets = np.empty(0, np.int64)
        ids = np.empty(0, ID_TYPE)
        for batch_idx in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_idx)
            row_idx = batch["doc_starts"].value_parent_indices().to_numpy()
            starts = (
                row_idx * self.sequence_length
                + batch["doc_starts"].flatten().to_numpy()
            )
            doc_ids = np.append(doc_ids, batch["doc_ids"].flatten().to_numpy())
            offsets = np.append(offsets, len(ids) + starts)
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.append(ids, unpadded_ids.to_numpy())
            if batch_idx == self._reader.num_record_batches - 1:
                offsets = np.append(offsets, len(ids))
            complete_docs = {
                "doc_id": doc_ids[: len(offsets) - 1],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            yield pa.record_batch(complete_docs)
            start += offsets[-1]
            doc_ids, offsets, ids = (
                doc_ids[-1:],
                np.zeros(1, np.int64),
                ids[offsets[-1] :],
            )


def _write_file(
    location: str, encoded_batches: Iterable[tuple], id_type, layout: TokenFileLayout
) -> dict[str, int]:
    """Write batches until the file is full or the input is exhausted; return document and token counts."""
    filesystem, path = resolve_arrow_path(location)
    parent_dir = os.path.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    buffer = _TokenBuffer(id_type, layout)
    n_documents = n_tokens = 0
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, buffer.schema
    ) as writer:
        for doc_ids, ids, offsets in encoded_batches:
            buffer.add(doc_ids, ids, offsets)
            while len(buffer) >= buffer.batch_tokens:
                writer.write_batch(buffer.take_batch())
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(ids)
            if n_tokens >= layout.tokens_per_file:
                break
        if len(buffer):
            writer.write_batch(buffer.take_batch())
    filesystem.move(temp_path, path)
    return {"n_documents": n_documents, "n_tokens": n_tokens}


class _TokenBuffer:
    """Buffers token ids and document start offsets until they are flushed as a record batch."""

    def __init__(self, id_type, layout: TokenFileLayout):
        self._length = layout.sequence_length
        self._ids = np.empty(0, id_type)
        self._doc_ids = self._starts = np.empty(0, np.int64)
        self.batch_tokens = layout.sequence_length * layout.sequences_per_batch
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), self._length),
            "attention_mask": pa.list_(pa.bool_(), self._length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_starts": pa.list_(pa.int32()),
        }
        self.schema = pa.schema(
            fields, {"sequences_per_batch": str(layout.sequences_per_batch)}
        )

    def __len__(self) -> int:
        return len(self._ids)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids = np.append(self._doc_ids, doc_ids)
        self._starts = np.append(self._starts, len(self) + offsets[:-1])
        self._ids = np.concatenate([self._ids, ids], dtype=self._ids.dtype)

    def take_batch(self) -> pa.RecordBatch:
        n_tokens = min(len(self), self.batch_tokens)
        ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        mask = np.pad(np.ones(n_tokens, bool), (0, len(ids) - n_tokens))
        bounds = np.searchsorted(self._starts, np.arange(0, len(ids) + 1, self._length))
        bounds, n_documents = bounds.astype(np.int32), bounds[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            pa.ListArray.from_arrays(bounds, self._doc_ids[:n_documents]),
            pa.ListArray.from_arrays(
                bounds, np.int32(self._starts[:n_documents] % self._length)
            ),
        ]
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_documents:]
        self._starts = self._starts[n_documents:] - n_tokens
        return pa.record_batch(columns, schema=self.schema)
