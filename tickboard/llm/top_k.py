"""Exact top-k inner-product search with the threshold algorithm of Fagin, Lotem and Naor (2003).

Candidates are indexed in one sorted list per dimension. A query scans each list from the end that
maximizes its score, and scores every vector it encounters. The values at the current depth give an
upper bound on the score of any unseen vector, so the query stops once its k-th score exceeds it.

Candidates are hash-partitioned into shards and queries into blocks. Each shard-block pair (a tile)
is searched by one task in bounded memory, and only its top ``k`` results per query are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.llm.frames import materialize

_NO_SCORE = np.iinfo(np.int64).min + 1
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
_SCORES_PER_BATCH = 1024 * 1024


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is non-finite or too large."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_values: int = 1024 * 1024,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``. Ties go to the smaller id, and a
    query with fewer than ``k`` candidates returns them all. A shard holds about ``shard_values``
    components and a block about ``block_queries`` queries; neither setting affects the result.

    Rows with a null id, vector or component are dropped, as are vectors whose squared norm exceeds
    the int64 range, since their scores could overflow. Shorter vectors, including empty ones, are
    zero-padded. Neither input is deduplicated, and ``exclude_own_id`` excludes all candidates with
    the query's id. Other columns are ignored; an empty input produces no rows.
    """
    if min(k, shard_values, block_queries) < 1:
        raise ValueError("k, shard_values and block_queries must be positive")
    queries = _materialize_valid_vectors(queries, "queries")
    candidates = _materialize_valid_vectors(candidates, "candidates")
    n_values = (
        candidates.agg(F.count("*") * F.max(F.size("vector") + 1)).first()[0] or 0
    )
    n_shards = max(math.ceil(n_values / shard_values), 1)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucket = F.pmod(F.hash("row"), F.lit(n_buckets)).alias(bucket_col)
        replica = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
            replica_col
        )
        # Tiles are small but compute-intensive, so their partitions must not be coalesced.
        partitioned_df = df.select("*", bucket, replica).repartition(
            n_buckets * n_replicas, "shard", "block"
        )
        return partitioned_df.groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard.sort_by("vec_id"), k, exclude_own_id)

    tile_results = (
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search, "row long, query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class SortedLists:
    """A shard's vectors, with their row indices sorted by each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self._vectors, self._ids = vectors, ids
        self._ascending = np.argsort(vectors, axis=0)
        self.n_scored = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of each result. Ties go to the earlier row.

        All queries scan the lists together, doubling the depth each round. Each newly seen vector
        is scored against all active queries. ``n_scored`` counts the scores computed.
        """
        n_rows = len(self._vectors)
        top_k = _TopKBuffer(len(queries), min(k, n_rows))
        active = np.arange(len(queries))
        is_seen = np.zeros(n_rows, bool)
        depth = 0
        while len(active) and not is_seen.all():
            next_depth = min(2 * depth + 1, n_rows)
            weights = queries[active]
            top_rows = self._ascending[::-1][
                depth:next_depth, (weights >= 0).any(axis=0)
            ]
            bottom_rows = self._ascending[depth:next_depth, (weights < 0).any(axis=0)]
            was_seen = is_seen.copy()
            is_seen[top_rows] = is_seen[bottom_rows] = True
            new_rows = np.flatnonzero(is_seen & ~was_seen)
            batch_size = -(-_SCORES_PER_BATCH // len(active))
            for start in range(0, len(new_rows), batch_size):
                rows = new_rows[start : start + batch_size]
                scores = _inner_products(weights, self._vectors[rows])
                if excluded_ids is not None:
                    scores[excluded_ids[active, None] == self._ids[rows]] = _NO_SCORE
                top_k.offer(active, rows, scores)
                self.n_scored += scores.size
            # Stop only above the bound: an unseen vector could tie and win on row index.
            active = active[
                top_k.scores[active, -1] <= self._bound(weights, next_depth)
            ]
            depth = next_depth
        query_idx, rank = np.nonzero(top_k.scores != _NO_SCORE)
        return query_idx, top_k.rows[query_idx, rank], top_k.scores[query_idx, rank]

    def _bound(self, weights: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on scores unseen at ``depth``, with a margin for rounding error."""
        dimensions = np.arange(self._vectors.shape[1])
        high = self._vectors[self._ascending[-depth], dimensions]
        low = self._vectors[self._ascending[depth - 1], dimensions]
        terms = weights * np.where(weights >= 0, high, low).astype(float)
        return terms.sum(axis=1) + 1e-10 * np.abs(terms).sum(axis=1)


class _TopKBuffer:
    """Each query's current top-k rows and scores, in descending score order."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.rows = np.zeros((n_queries, k), np.int64)

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge a matrix of ``scores``, sorting in only those that outrank the k-th result."""
        k = self.scores.shape[1]
        kth_score = self.scores[queries, -1:]
        kth_row = self.rows[queries, -1:]
        query_idx, row_idx = np.nonzero(
            (scores > kth_score) | (scores == kth_score) & (rows < kth_row)
        )
        updated_queries = queries[np.unique(query_idx)]
        merged_queries = np.concatenate(
            [np.repeat(updated_queries, k), queries[query_idx]]
        )
        merged_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[query_idx, row_idx]]
        )
        merged_rows = np.concatenate(
            [self.rows[updated_queries].ravel(), rows[row_idx]]
        )
        order = np.lexsort((merged_rows, -merged_scores, merged_queries))
        top_idx = order[
            np.searchsorted(merged_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.rows[updated_queries] = (
            merged_scores[top_idx],
            merged_rows[top_idx],
        )


def _materialize_valid_vectors(df: DataFrame, label: str) -> DataFrame:
    """Materialize valid vectors so the row ids used for partitioning survive executor loss."""
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x * x.cast("double")
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return materialize(
        valid_df.withColumn("row", F.monotonically_increasing_id()), label
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    vectors = pa.concat_arrays(
        [table["vector"].combine_chunks() for table in (block, shard)]
    )
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    query_idx, row_idx, scores = SortedLists(
        matrix[len(block) :], candidate_ids
    ).search(matrix[: len(block)], k, query_ids if exclude_own_id else None)
    query_columns = {
        "row": block["row"].take(query_idx),
        "query_id": query_ids[query_idx],
    }
    return pa.table(
        {**query_columns, "vec_id": candidate_ids[row_idx], "score": scores}
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 where it is exact (below 2**53)."""
    if int(np.abs(left).max()) * int(np.abs(right).max()) * left.shape[1] < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T
