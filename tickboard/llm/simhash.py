"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Covering LSH (Pagh, 2016) applies a family of bit masks to each fingerprint, built so that any set
of differing bits within the Hamming radius is cleared by at least one mask. Fingerprints within
the radius are therefore guaranteed to collide in some hash table, with no false negatives.

Only distinct fingerprints are hashed, so exact duplicates share a single entry per table.
Tasks emit a spanning forest of their matches instead of all matching pairs.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickboard.llm.arrays import parts
from tickboard.llm.components import find_component_roots, union_sets
from tickboard.llm.frames import (
    make_batch_udf,
    doc_id,
    materialize,
    document_struct,
    sanitize_text,
)
from tickboard.operators.joins import broadcast_if_small, salted_join

_MAX_DISTANCE = 10
_SHINGLES_PER_BATCH = 64 * 1024
_MEMBERS_PER_BATCH = 32 * 1024


@dataclass(frozen=True)
class SimHashSpec:
    """Fingerprinting parameters and the Hamming distance threshold for a match.

    ``tile_size`` only limits the work per task: larger buckets are split into slices of about that
    size, and each pair of slices is compared independently.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_size: int = 2048

    def __post_init__(self):
        if min(self.shingle_words, self.tile_size) < 1:
            raise ValueError("shingle_words and tile_size must be positive")
        if not 0 <= self.max_distance <= _MAX_DISTANCE:
            raise ValueError(f"max_distance must lie between 0 and {_MAX_DISTANCE}")


def find_near_duplicate_groups(
    documents: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``spec.max_distance`` are connected, and ``component_id``
    is the smallest id in the document's connected component, including its own.

    Returns one row per input row. Rows are matched on text only, even if they share an id. Null
    ids sort last, so ``component_id`` is null only if every id in the group is null. Null and blank
    texts have fingerprint zero, which is matched like any other. Long texts are not truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    rows = materialize(
        documents.select(doc_id(), fingerprint(sanitize_text(), spec)), "fingerprints"
    )
    grouped = salted_join(rows, _find_representatives(rows, spec), ["fingerprint"])
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept, with ties broken by smallest fingerprint, then text.
    Only ids and fingerprints are materialized, so ``documents`` must be cheap to re-read. Texts are
    not shuffled as long as the set of ids to drop is small enough to broadcast.
    """
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(doc_id()).alias("key")
    rows = materialize(
        documents.select(doc_id(), fingerprint(sanitize_text(), spec)), "fingerprints"
    )
    representative_rows = _find_representatives(rows, spec).filter(
        "fingerprint = leader.fingerprint"
    )
    representatives = materialize(representative_rows.select("leader.*"), "leaders")
    flagged_ids = rows.select(join_key, F.lit(False).alias("leads")).union(
        representatives.select(join_key, F.lit(True))
    )
    counts_by_id = flagged_ids.groupBy("key").agg(
        F.count_if(~F.col("leads")).alias("n_rows"), F.count_if("leads").alias("n_kept")
    )
    duplicate_ids = materialize(counts_by_id.filter("n_kept < n_rows"), "losing-ids")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        keyed_docs = documents.select(join_key, document_struct())
        return keyed_docs.join(
            broadcast_if_small(ids.select("key")), "key", how
        ).select("document.*")

    retained_docs = filter_by_ids(duplicate_ids, "left_anti")
    ambiguous_ids = duplicate_ids.filter("n_kept > 0")
    if ambiguous_ids.isEmpty():
        return retained_docs
    return retained_docs.union(
        _select_representative_rows(
            filter_by_ids(ambiguous_ids, "left_semi"), representatives, spec
        )
    )


def fingerprint(text: Column, spec: SimHashSpec = SimHashSpec()) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle is counted, and text shorter than the shingle size is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_fingerprint(text_bytes, spec) for text_bytes in encoded], pa.int64()
        )

    return make_batch_udf(fingerprint_batch, "long")(text).alias("fingerprint")


def covering_masks(radius: int) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed 64-bit masks; any ``radius`` bits are cleared by one.

    Each bit is assigned a non-zero vector over GF(2) of dimension ``radius + 1``, and mask ``v``
    keeps the bits whose vector has an odd dot product with ``v``. No ``radius`` vectors span the
    space, so some ``v`` is orthogonal to all of them. Vectors are assigned round-robin, so each
    mask keeps about 32 bits.
    """
    nonzero_vectors = range(1, 2 ** (radius + 1))
    vectors = random.Random(radius).sample(nonzero_vectors, len(nonzero_vectors))
    mask_bits = [
        [(vectors[bit % len(vectors)] & mask).bit_count() % 2 for bit in range(64)]
        for mask in nonzero_vectors
    ]
    return np.packbits(mask_bits, bitorder="little").view("<i8").tolist()


def _fingerprint(text: bytes, spec: SimHashSpec) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None)
        for offset in range(min(spec.shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(spec.seed))
    bit_votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return np.packbits(bit_votes > 0, bitorder="little").view("<i8").item()


def _find_representatives(rows: DataFrame, spec: SimHashSpec) -> DataFrame:
    """Map each distinct fingerprint to the id and fingerprint of its group's representative."""
    first_doc_ids = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    distinct_fingerprints = materialize(first_doc_ids, "distinct-fingerprints")
    roots = find_component_roots(
        _build_edges(distinct_fingerprints, spec)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    members = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "fingerprint")
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return salted_join(members, representatives, ["root"]).select(
        "fingerprint", F.col("leader").dropFields("is_unnamed").alias("leader")
    )


def _select_representative_rows(
    documents: DataFrame, representatives: DataFrame, spec: SimHashSpec
) -> DataFrame:
    """Select one row per representative from ``documents`` with non-unique ids."""
    fingerprinted_docs = documents.select(
        doc_id(), fingerprint(sanitize_text(), spec), document_struct()
    )
    join_key = F.struct("doc_id", "fingerprint").alias("leader")
    candidates = materialize(fingerprinted_docs, "ambiguous-documents").select(
        join_key, "document"
    )
    row_number = F.row_number().over(
        Window.partitionBy("leader").orderBy("document.text")
    )
    matched_docs = candidates.join(
        representatives.select(join_key), "leader", "left_semi"
    )
    return (
        matched_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("document.*")
    )


def _build_edges(distinct_fingerprints: DataFrame, spec: SimHashSpec) -> DataFrame:
    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch["members"]
            for chunk in parts(tiles.value_lengths().to_numpy(), _MEMBERS_PER_BATCH):
                yield _find_spanning_edges(tiles[chunk], spec.max_distance)

    return _build_tiles(distinct_fingerprints, spec).mapInArrow(
        generate_edges, "node long, parent long"
    )


def _build_tiles(distinct_fingerprints: DataFrame, spec: SimHashSpec) -> DataFrame:
    """Split LSH buckets into bounded-size tiles that cover every pair within each bucket."""
    simhash = F.col("fingerprint")
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in covering_masks(spec.max_distance))
    )
    with_masks = distinct_fingerprints.select(simhash, F.explode(masks).alias("mask"))
    entries = with_masks.select(
        simhash, F.xxhash64("mask", simhash.bitwiseAND(F.col("mask"))).alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    n_slices = F.ceil(F.col("count") / spec.tile_size)
    # Both sides of this join are plain scans, so adaptive query execution can split skewed buckets.
    sliced = entries.join(
        materialize(shared_buckets, "shared-buckets"), "bucket"
    ).select(
        "bucket",
        simhash,
        F.pmod(F.xxhash64(simhash), n_slices).alias("slice"),
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("other"),
    )
    tiles = sliced.groupBy(
        "bucket", F.least("slice", "other"), F.greatest("slice", "other")
    )
    return tiles.agg(F.collect_list(simhash).alias("members")).select("members")


def _find_spanning_edges(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare pairs within each tile and link each fingerprint to the smallest in its component."""
    members = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    nodes, node_idx = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(nodes))
    left_idx = np.arange(len(members))
    offset = 1
    while len(left_idx := left_idx[left_idx + offset < tile_end[left_idx]]):
        match_idx = left_idx[
            np.bitwise_count(bits[left_idx] ^ bits[left_idx + offset]) <= max_distance
        ]
        union_sets(roots, node_idx[match_idx], node_idx[match_idx + offset])
        offset += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )
