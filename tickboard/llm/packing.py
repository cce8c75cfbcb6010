"""Pack documents into training sequences using first-fit-decreasing bin packing.

Documents are split only when necessary, into full-length chunks and one remainder. Chunks are
hash-partitioned into groups, Spark sorts each group by descending length, and a tournament tree
finds the first sequence that fits each chunk. Groups are independent and are packed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    ranges,
    split_batches_by_text_size,
)
from tickboard.llm.frames import doc_id, broadcast_to_workers, sanitize_text
from tickboard.llm.tokenization import DocumentEncoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BITS_WITHIN_GROUP = 36


class TournamentTree:
    """A tree over bins of equal ``capacity``. Each node stores its subtree's maximum free space."""

    def __init__(self, n_bins: int, capacity: int):
        self._n_leaves = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._n_leaves)
        self._capacity = capacity

    def has_room(self, size: int) -> bool:
        """Return whether any bin can fit an item of ``size``."""
        return self._room[1] >= size

    def place(self, size: int) -> tuple[int, int]:
        """Allocate ``size`` in the first bin that fits; return the bin index and offset in it."""
        free_space, node = self._room, 1
        while node < self._n_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._n_leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    group_documents: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and assign their chunks to sequences.

    Returns one row per chunk: ``doc_id``, its ``start`` in the document, ``length``, the
    document's ``doc_tokens``, ``ids``, ``sequence_id`` and its ``offset`` in that sequence. Every
    token belongs to exactly one chunk, and a sequence's chunks are contiguous from offset 0.
    Sequence ids are unique but not consecutive. The result depends on the rows and ``seed``,
    not on row order or partitioning; ties in length are broken by ``doc_id`` and ``start``.

    Null or empty text yields only ``end_id``, and long text spans as many sequences as needed.
    Duplicate rows and rows with null or duplicate ids are all packed. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if min(sequence_length, group_documents) < 1:
        raise ValueError("sequence_length and group_documents must be positive")
    encoder = DocumentEncoder(tokenizer_path, end_id)
    encoder_bc = broadcast_to_workers(documents.sparkSession, encoder)
    dtype = encoder.dtype

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _tokenize_and_split(batch, encoder_bc.value, sequence_length)
            for batch in split_batches_by_text_size(batches)
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _FirstFitPacker(sequence_length, 2 * group_documents)
        for batch in batches:
            placements = map(
                packer.place, batch["group"].to_pylist(), batch["length"].to_pylist()
            )
            sequence_ids, offsets = np.fromiter(placements, (np.int64, 2)).T
            data, byte_offsets = flatten_bytes(batch["ids"])
            ids = to_binary_array(
                data.view(dtype).astype("<u4"), byte_offsets // dtype.itemsize
            )
            metadata = {
                name: batch[name]
                for name in ("doc_id", "start", "length", "doc_tokens")
            }
            yield pa.record_batch(
                {**metadata, "ids": ids, "sequence_id": sequence_ids, "offset": offsets}
            )

    n_groups = max(math.ceil(documents.count() / group_documents), 1)
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "doc_tokens", "ids")
    chunks = documents.select(doc_id(), sanitize_text()).mapInArrow(
        chunk_documents, _PIECE_SCHEMA
    )
    grouped = chunks.withColumn("draw", chunk_hash).withColumn(
        "group", F.pmod("draw", F.lit(n_groups))
    )
    return (
        grouped.repartition("group")
        .sortWithinPartitions("group", F.desc("length"), "doc_id", "start", "draw")
        .mapInArrow(pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def build_training_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate packed chunks into sequences with padded ``ids``, ``n_tokens`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, F.lit(4 * sequence_length), padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


class _FirstFitPacker:
    """Packs chunks sorted by group and descending length, keeping one tree in memory at a time."""

    def __init__(self, capacity: int, n_bins: int):
        self._capacity, self._n_bins = capacity, n_bins
        self._group = self._tree = None
        self._tree_start = self._next_sequence = 0

    def place(self, group: int, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence; return the sequence id and the chunk's offset in it."""
        if group != self._group:
            self._group, self._tree, self._next_sequence = (
                group,
                None,
                group << _BITS_WITHIN_GROUP,
            )
        if length == self._capacity:
            self._next_sequence += 1
            return self._next_sequence - 1, 0
        # A tree only fills up when many duplicate rows skew a group. Start a new one in that case.
        if self._tree is None or not self._tree.has_room(length):
            self._tree = TournamentTree(self._n_bins, self._capacity)
            self._tree_start = self._next_sequence
        bin_index, offset = self._tree.place(length)
        self._next_sequence = max(self._next_sequence, self._tree_start + bin_index + 1)
        return self._tree_start + bin_index, offset


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: DocumentEncoder, max_length: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    doc_tokens = np.diff(offsets)
    n_chunks = -(-doc_tokens // max_length)
    row_idx = np.repeat(np.arange(len(batch)), n_chunks)
    starts = ranges(0, n_chunks) * max_length
    chunk_offsets = np.append(offsets[row_idx] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_tokens[row_idx],
            "ids": to_binary_array(ids, chunk_offsets),
        }
    )
