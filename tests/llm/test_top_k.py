import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import read_table_rows
from tests.support import assert_same_rows
from tickboard.llm import queries
from tickboard.llm.top_k import SortedLists, quantise, top_k_search


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["row", "shard", "block", "score"], F.lit("extra"))
    )


@pytest.mark.parametrize(
    ("n_dimensions", "spread"), [(1, 2), (2, 3), (3, 50), (40, 9), (4, 10**9)]
)
def test_sorted_lists_match_brute_force(n_dimensions, spread):
    matrix = np.random.default_rng(spread).integers(
        -spread, spread, (400, n_dimensions)
    )
    rows = list(enumerate(matrix.tolist()))
    ids = np.arange(400)
    for query_ids in ([0], [1], [2], list(range(30))):
        query, row, score = SortedLists(matrix, ids).search(
            matrix[query_ids], 7, ids[query_ids]
        )
        expected = brute_force_top_k([rows[i] for i in query_ids], rows, 7)
        assert list(zip(ids[query_ids][query], row, score)) == [
            (q, n, s) for q, _, n, s in expected
        ]


def test_search_terminates_early_at_threshold():
    matrix = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(int)
    index = SortedLists(matrix, np.arange(len(matrix)))
    _, row_indices, _ = index.search(matrix[:10], 5)
    expected = np.argsort(-matrix[:10] @ matrix.T, kind="stable")[:, :5]
    assert row_indices.tolist() == expected.ravel().tolist()
    assert index.n_scored < 0.2 * 10 * len(matrix)


def test_edge_case_vectors_across_shards_and_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 3, (40, 4)).tolist()))
    rows += [(40 + n, [2, 2, 2, 2]) for n in range(20)] + [
        rows[0],
        (-1, []),
        (-2, [1] * 6),
    ]
    invalid_rows = [(70, None), (71, [1, None]), (None, [9] * 4), (72, [2**40] * 4)]
    vectors_df = create_vectors_df(spark, rows + invalid_rows)
    for k in (3, 100):
        result_df = top_k_search(
            vectors_df, vectors_df, k, shard_values=150, block_queries=25
        )
        assert_same_rows(result_df, brute_force_top_k(rows, rows, k))


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    one_row_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    for queries_df, candidates_df in (
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ):
        assert top_k_search(queries_df, candidates_df, 2).collect() == []


def test_quantise_rounds_down_and_nulls_invalid_values(spark):
    vector = F.lit([0.5, -0.001, math.nan, math.inf, -math.inf, 1e30, None])
    assert spark.range(1).select(quantise(vector, 64)).first()[0] == [
        32,
        -1,
        *[None] * 5,
    ]


def test_top_inner_products_query_matches_brute_force(spark, small_dir):
    embeddings = read_table_rows(small_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert_same_rows(queries.top_inner_products(spark, small_dir), expected)
