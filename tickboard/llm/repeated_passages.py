"""Exact substring deduplication across documents using suffix arrays.

A corpus-wide suffix array does not fit in memory, so :mod:`suffix_routes` partitions the suffixes
into routes that keep shared prefixes together, and :mod:`suffix_sort` sorts each independently.
Adjacent suffixes with a common prefix of ``min_bytes`` are the same passage, which is kept only in
the earliest document. Hashes are used for routing; matches are decided by comparing bytes.

Skew from frequent text is handled in two ways. Identical segments are deduplicated before the
shuffle. Routes that are still too large are sorted in salted partitions, and a final pass
deduplicates the remaining candidates across those partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.arrays import (
    MAX_CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    parts,
    ranges,
    run_offsets,
    to_struct_lists,
)
from tickboard.llm.frames import (
    doc_id,
    materialize,
    document_struct,
    sanitize_text,
    with_text,
)
from tickboard.llm.suffix_routes import find_shared_segments
from tickboard.llm.suffix_sort import sort_suffixes
from tickboard.llm.text_blocks import cogroup_blocks, materialize_blocks
from tickboard.operators.joins import lookup_join, salted_join

_CANDIDATE_SCHEMA = "digest binary, doc_id long, start long, end long, finalist binary"
_SUFFIXES_PER_BATCH = 64 * 1024


@dataclass(frozen=True)
class PassageSpec:
    """Minimum duplicate length to remove, plus two memory limits that do not affect results."""

    min_bytes: int = 50
    block_bytes: int = MAX_CHUNK_BYTES
    suffixes_per_sort: int = 512 * 1024

    def __post_init__(self):
        if min(self.min_bytes, self.block_bytes, self.suffixes_per_sort) < 1:
            raise ValueError("all sizes must be positive")


def find_repeated_passages(
    documents: DataFrame, spec: PassageSpec = PassageSpec()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A UTF-8 byte is removed if it is in a substring of length ``spec.min_bytes`` that also occurs in
    a document with a smaller id. Matches use the original text and never cross document boundaries.
    ``spans`` lists the maximal removed ranges as ``(start, end)``, with the end exclusive.

    Returns one row per input row. Duplicates within a document, or among rows with the same id,
    are not removed. Rows with a null id are excluded from matching. Null text is treated as empty,
    and long texts are not truncated. Other columns are ignored, and empty input produces an empty
    result.
    """

    def deduplicate_block(
        _: int, batch: pa.RecordBatch, duplicate_spans: pa.Table
    ) -> pa.Table:
        data, offsets = flatten_bytes(batch["text"])
        row_idx, start, end = _merge_spans(duplicate_spans, offsets)
        spans = to_struct_lists(
            row_idx,
            len(batch),
            start=start - offsets[row_idx],
            end=end - offsets[row_idx],
        )
        kept_bytes = _remove_spans(data, offsets, start, end)
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": kept_bytes,
            }
        )

    blocks = materialize_blocks(
        documents.select(doc_id(), sanitize_text()), spec.block_bytes
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return cogroup_blocks(
        blocks, _find_duplicate_spans(blocks, spec), deduplicate_block, schema
    )


def remove_repeated_passages(
    documents: DataFrame, spec: PassageSpec = PassageSpec()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, preserving all columns.

    Partially matched characters are removed entirely, and rows with no remaining text are dropped.
    Texts that were already null or empty are unchanged. ``n_chars`` is updated for the new text.
    """

    def deduplicate_block(
        _: int, batch: pa.RecordBatch, duplicate_spans: pa.Table
    ) -> pa.Table:
        data, offsets = flatten_bytes(batch["text"])
        _, start, end = _merge_spans(
            _align_to_char_boundaries(duplicate_spans, data), offsets
        )
        kept_text = _remove_spans(data, offsets, start, end).cast(pa.string())
        return pa.table(
            {
                "document": batch["document"],
                "n_bytes": np.diff(offsets),
                "kept": kept_text,
            }
        )

    # Empty the text in the passthrough struct while preserving whether it was null.
    passthrough = (
        document_struct().withField("text", F.left("text", F.lit(0))).alias("document")
    )
    prepared_docs = documents.select(doc_id(), sanitize_text(), passthrough)
    blocks = materialize_blocks(prepared_docs, spec.block_bytes)
    schema = (
        f"{prepared_docs.select('document').schema.toDDL()}, n_bytes long, kept string"
    )
    deduplicated = cogroup_blocks(
        blocks, _find_duplicate_spans(blocks, spec), deduplicate_block, schema
    )
    updated_doc = F.col("document").withField("text", F.concat("document.text", "kept"))
    retained_docs = deduplicated.filter("n_bytes = 0 OR kept <> ''").select(
        updated_doc.alias("document")
    )
    return with_text(retained_docs.select("document.*"), F.col("text"))


def _find_duplicate_spans(blocks: DataFrame, spec: PassageSpec) -> DataFrame:
    """Return the ``block``, ``start`` and ``end`` of each span to remove. Spans may overlap."""
    hashed_segments = find_shared_segments(blocks, spec.min_bytes).withColumns(
        {
            "digest": F.unhex(F.sha2("content", 256)),
            "n_bytes": F.length("content").cast("long"),
        }
    )
    segments = materialize(hashed_segments, "stretches")
    occurrences = segments.select("digest", "doc_id", "block", "position", "n_bytes")
    duplicates = _resolve_duplicate_candidates(
        materialize(_sort_segment_suffixes(segments, spec), "suffix-findings")
    )

    # Remove only the matched spans from a segment's first document, and the whole segment elsewhere.
    spans = duplicates.select(
        "digest", "doc_id", F.struct("start", "end").alias("span")
    )
    spans_by_digest = (
        spans.unionByName(
            occurrences.select("digest", "doc_id"), allowMissingColumns=True
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_doc_id"), F.collect_list("span").alias("spans")
        )
    )
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))
    )
    spans_to_remove = F.when(
        F.col("doc_id") > F.col("first_doc_id"), full_span
    ).otherwise(F.col("spans"))
    relative_spans = salted_join(occurrences, spans_by_digest, ["digest"]).select(
        "block", "position", F.inline(spans_to_remove)
    )
    return relative_spans.selectExpr(
        "block", "position + start AS start", "position + end AS end"
    )


def _sort_segment_suffixes(segments: DataFrame, spec: PassageSpec) -> DataFrame:
    """Sort the suffixes of each distinct segment, attributing it to its smallest ``doc_id``."""
    n_suffixes = F.sum(F.col("n_bytes") - (spec.min_bytes - 1))
    sizes_by_route = (
        segments.select("route", "digest", "n_bytes").distinct().groupBy("route")
    )
    partition_counts = sizes_by_route.agg(
        F.ceil(n_suffixes / spec.suffixes_per_sort).alias("n_parts")
    )
    by_content = segments.groupBy("route", "digest", "n_bytes", "content")
    distinct_segments = by_content.agg(F.min("doc_id").alias("doc_id"))
    partitions = (
        lookup_join(
            distinct_segments,
            materialize(partition_counts.filter("n_parts > 1"), "large-routes"),
            ["route"],
        )
        .groupBy("route", F.pmod(F.xxhash64("digest"), "n_parts").alias("part"))
        .agg(
            F.collect_list(F.struct("digest", "doc_id", "content")).alias("stretches"),
            n_suffixes.alias("n_suffixes"),
        )
    )

    def sort_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in parts(batch["n_suffixes"].to_numpy(), _SUFFIXES_PER_BATCH):
                yield from _find_duplicate_candidates(batch[chunk], spec.min_bytes)

    return partitions.mapInArrow(sort_batches, _CANDIDATE_SCHEMA)


def _find_duplicate_candidates(
    partitions: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each partition's duplicate spans, then windows to compare across salted partitions."""
    segments = partitions["stretches"].flatten()
    partition_sizes = partitions["n_suffixes"].to_numpy()
    data, offsets = flatten_bytes(segments.field("content"))
    byte_to_segment = np.repeat(
        np.arange(len(segments), dtype=np.int32), np.diff(offsets)
    )
    positions = ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)

    suffixes, group_offsets = sort_suffixes(data, positions, partition_sizes, min_bytes)
    doc_ids = segments.field("doc_id").to_numpy()[byte_to_segment[suffixes]]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )

    def build_batch(
        first: np.ndarray, last: np.ndarray, window_bytes: pa.Array
    ) -> pa.RecordBatch:
        segment_idx = byte_to_segment[first]
        id_columns = {
            name: segments.field(name).take(segment_idx)
            for name in ("digest", "doc_id")
        }
        span_columns = {
            "start": first - offsets[segment_idx],
            "end": last + min_bytes - offsets[segment_idx],
        }
        return pa.record_batch({**id_columns, **span_columns, "finalist": window_bytes})

    duplicates = np.flatnonzero(is_duplicate)
    runs = run_offsets(
        byte_to_segment[duplicates], duplicates - np.arange(len(duplicates))
    )
    yield build_batch(
        duplicates[runs[:-1]],
        duplicates[runs[1:] - 1],
        pa.nulls(len(runs) - 1, pa.binary()),
    )

    is_salted = partitions["part"].is_valid().to_numpy(zero_copy_only=False)
    candidates = positions[
        np.repeat(is_salted, partition_sizes) & ~is_duplicate[positions]
    ]
    if len(candidates):
        windows = np.lib.stride_tricks.sliding_window_view(data, min_bytes)[
            candidates
        ].ravel()
        yield build_batch(
            candidates,
            candidates,
            to_binary_array(windows, min_bytes * np.arange(len(candidates) + 1)),
        )


def _resolve_duplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Combine within-partition duplicate spans with duplicates found across salted partitions."""
    unresolved = candidates.filter(F.col("finalist").isNotNull())
    first_doc_ids = unresolved.groupBy("finalist").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    duplicates = salted_join(unresolved, first_doc_ids, ["finalist"]).filter(
        "doc_id > first_doc_id"
    )
    return candidates.filter(F.isnull("finalist")).unionByName(
        duplicates.drop("first_doc_id")
    )


def _merge_spans(spans: pa.Table, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per document and return row indices, starts and ends."""
    sorted_spans = spans.sort_by("start")
    start = sorted_spans["start"].to_numpy()
    max_end = np.maximum.accumulate(sorted_spans["end"].to_numpy())
    row_idx = np.searchsorted(offsets, start, "right") - 1
    group_offsets = run_offsets(row_idx, np.cumsum(start > np.roll(max_end, 1)))
    return (
        row_idx[group_offsets[:-1]],
        start[group_offsets[:-1]],
        max_end[group_offsets[1:] - 1],
    )


def _align_to_char_boundaries(spans: pa.Table, data: np.ndarray) -> pa.Table:
    is_continuation_byte = np.append(data >> 6 == 0b10, False)
    start = spans["start"].to_numpy()
    end = spans["end"].to_numpy()
    for _ in range(3):
        start = start - is_continuation_byte[start]
        end = end + is_continuation_byte[end]
    return pa.table({"start": start, "end": end})


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Remove spans from each text in a block. Spans must be sorted and non-overlapping."""
    sizes = np.diff(np.column_stack([start, end]).ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    removed_before = sizes_to_offsets(end - start)[np.searchsorted(start, offsets)]
    return to_binary_array(data[keep_mask], offsets - removed_before)
