"""Partition the suffixes of a corpus into small groups that can be sorted independently.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* (minimizer) is the minimum
hash of its fixed-width substrings. Equal windows have equal anchors, and adjacent windows usually
do, so there is about one anchor per ten bytes.

1. Each block emits its anchors, at six bytes each. An anchor unique to one document cannot occur
   in a window shared by two documents, so its suffixes need no sorting.
2. Every other anchor is assigned a *route*: a partition key derived from one of its locations. The
   anchors of a repeated passage occur in the same locations, so they get the same route.
3. Each block extracts *segments* of consecutive windows with the same route.

Equal windows therefore always share a route, and repeated text is shuffled about once.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    sliding_uint64_keys,
    ranges,
    run_offsets,
    splitmix64_hash,
)
from tickboard.llm.text_blocks import map_blocks, cogroup_blocks

# Split long documents into sections to limit segment size and spread them across routes.
SECTION_WINDOWS = 16 * 1024

_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024
_WINDOWS_PER_BATCH = 32 * 1024
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class _AnchorRuns(NamedTuple):
    """A block's runs of windows with the same anchor. Each key packs a bucket and a 32-bit hash."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    section: np.ndarray
    section_row: np.ndarray


def find_shared_segments(blocks: DataFrame, length: int) -> DataFrame:
    """Return segments covering every ``length``-byte window found in two or more documents.

    The columns are ``block``, ``position``, ``doc_id``, ``route`` and ``content``. Hash collisions
    can cause false positives but no false negatives. Documents with a null id are ignored.
    """
    n_bytes, n_blocks = blocks.agg(F.zeroifnull(F.sum("n_bytes")), F.count("*")).first()
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET), min(parallelism, n_blocks), 1
    )

    def emit_anchors(block_id: int, rows: pa.RecordBatch) -> pa.RecordBatch:
        return _group_anchors_by_bucket(
            block_id, _find_anchor_runs(rows, length, n_buckets)
        )

    def emit_segments(
        block_id: int, rows: pa.RecordBatch, anchor_routes: pa.Table
    ) -> pa.Table:
        return _extract_segments(
            block_id,
            rows,
            _find_anchor_runs(rows, length, n_buckets),
            anchor_routes,
            length,
        )

    anchors = map_blocks(
        blocks, emit_anchors, "bucket long, block long, hashes binary, sections binary"
    )
    anchor_routes = anchors.groupBy("bucket").applyInArrow(
        _assign_anchor_routes, "bucket long, block long, hashes binary, routes binary"
    )
    schema = "block long, position long, doc_id long, route long, content binary"
    return cogroup_blocks(blocks, anchor_routes, emit_segments, schema)


def compute_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each ``length``-byte window's minimum hash over substrings of 64% of that length."""
    width = max(length * 16 // 25, 1)
    n_substrings = len(data) - width + 1
    word_hashes = splitmix64_hash(sliding_uint64_keys(data) >> 8 * max(8 - width, 0))
    hashes = word_hashes[:n_substrings]
    for offset in range(8, width, 8):
        hashes = (
            hashes * _ODD_MULTIPLIER
            + word_hashes[min(offset, width - 8) :][:n_substrings]
        )
    span, target_span = 1, length - width + 1
    while step := min(span, target_span - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _find_anchor_runs(rows: pa.RecordBatch, length: int, n_buckets: int) -> _AnchorRuns:
    data, offsets = flatten_bytes(rows["text"])
    has_id = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    n_windows = np.maximum(np.diff(offsets) - length + 1, 0) * has_id
    n_sections = -(-n_windows // SECTION_WINDOWS)
    section_row = np.repeat(np.arange(len(rows)), n_sections)
    section_start = offsets[section_row] + ranges(0, n_sections) * SECTION_WINDOWS
    row_end = offsets[:-1] + n_windows
    section_end = np.minimum(section_start + SECTION_WINDOWS, row_end[section_row])

    # A run ends at a section boundary or where the anchor changes. Hash in batches so that the
    # intermediate arrays fit in the CPU cache.
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[section_start] = is_run_start[section_end] = True
    anchors = [np.empty(0, np.uint64)]
    max_end = int(section_end.max(initial=0))
    for start in range(
        int(section_start.min(initial=max_end)), max_end, _WINDOWS_PER_BATCH
    ):
        end = min(start + _WINDOWS_PER_BATCH, max_end)
        batch_anchors = compute_window_anchors(data[start : end + length - 1], length)
        is_run_start[start] = True
        is_run_start[start + 1 : end] |= batch_anchors[1:] != batch_anchors[:-1]
        anchors.append(batch_anchors[np.flatnonzero(is_run_start[start:end])])

    # Drop runs outside all sections, since their windows would cross document boundaries.
    boundaries = np.flatnonzero(is_run_start)
    first_run = np.searchsorted(boundaries, section_start)
    n_runs = np.searchsorted(boundaries, section_end) - first_run
    valid_idx = ranges(first_run, n_runs)
    hashes = splitmix64_hash(np.concatenate(anchors)[valid_idx])
    key = ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
    section = np.repeat(np.arange(len(n_runs)), n_runs)
    return _AnchorRuns(
        boundaries[valid_idx], boundaries[valid_idx + 1], key, section, section_row
    )


def _group_anchors_by_bucket(block_id: int, runs: _AnchorRuns) -> pa.RecordBatch:
    """Return one row per bucket, listing each anchor once, or twice if documents share it."""
    order = np.argsort(runs.key)
    keys = runs.key[order]
    sections = runs.section[order]
    starts = run_offsets(keys)[:-1]
    min_section = np.minimum.reduceat(sections, starts)
    max_section = np.maximum.reduceat(sections, starts)
    repeats = 1 + (runs.section_row[min_section] != runs.section_row[max_section])
    keys = np.repeat(keys[starts], repeats)
    sections = np.repeat(min_section, repeats)
    offsets = run_offsets(keys >> 32)
    return pa.record_batch(
        {
            "bucket": keys[offsets[:-1]] >> 32,
            "block": np.full(len(offsets) - 1, block_id),
            "hashes": to_binary_array(keys.astype("<u4"), offsets),
            "sections": to_binary_array(sections.astype("<u2"), offsets),
        }
    )


def _assign_anchor_routes(anchors: pa.Table) -> pa.Table:
    """Return each block's shared anchors in this bucket, along with their assigned routes."""
    data, offsets = flatten_bytes(anchors["hashes"])
    hashes, offsets = data.view("<u4"), offsets // 4
    sections = flatten_bytes(anchors["sections"])[0].view("<u2")

    order = np.argsort(hashes)
    sizes = np.diff(run_offsets(hashes[order]))
    shared_idx = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    block_ids = np.repeat(anchors["block"].to_numpy(), np.diff(offsets))[shared_idx]
    location_hashes = splitmix64_hash(~(block_ids << 16 | sections[shared_idx]))
    routes = np.zeros(len(hashes), "<u4")
    is_shared = np.zeros(len(hashes), bool)
    routes[shared_idx] = np.repeat(
        np.minimum.reduceat(location_hashes, sizes_to_offsets(sizes)[:-1]), sizes
    )
    is_shared[shared_idx] = True

    shared_offsets = sizes_to_offsets(is_shared)[offsets]
    columns = {
        "bucket": anchors["bucket"],
        "block": anchors["block"],
        "hashes": to_binary_array(hashes[is_shared], shared_offsets),
        "routes": to_binary_array(routes[is_shared], shared_offsets),
    }
    return pa.table(columns).filter(np.diff(shared_offsets) > 0)


def _extract_segments(
    block_id: int,
    rows: pa.RecordBatch,
    runs: _AnchorRuns,
    anchor_routes: pa.Table,
    length: int,
) -> pa.Table:
    anchor_routes = anchor_routes.sort_by("bucket")
    hashes, offsets = flatten_bytes(anchor_routes["hashes"])
    buckets = np.repeat(anchor_routes["bucket"].to_numpy(), np.diff(offsets) // 4)
    keys = np.append(buckets << 32 | hashes.view("<u4"), np.iinfo(np.int64).max)
    key_idx = np.searchsorted(keys, runs.key)
    shared_idx = np.flatnonzero(keys[key_idx] == runs.key)
    routes = (
        flatten_bytes(anchor_routes["routes"])[0]
        .view("<u4")[key_idx[shared_idx]]
        .astype(np.int64)
    )

    segment_offsets = run_offsets(
        routes, runs.section[shared_idx], shared_idx - np.arange(len(shared_idx))
    )
    first_run = shared_idx[segment_offsets[:-1]]
    last_run = shared_idx[segment_offsets[1:] - 1]
    text = flatten_bytes(rows["text"])[0].tobytes()
    spans = zip(
        runs.start[first_run].tolist(), (runs.end[last_run] + length - 1).tolist()
    )
    return pa.table(
        {
            "block": np.full(len(first_run), block_id),
            "position": runs.start[first_run],
            "doc_id": rows["doc_id"].take(runs.section_row[runs.section[first_run]]),
            "route": routes[segment_offsets[:-1]],
            "content": pa.array([text[start:end] for start, end in spans], pa.binary()),
        }
    )
