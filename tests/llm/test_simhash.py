import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_fingerprint,
    reference_groups,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows
from tickboard.llm import queries, simhash
from tickboard.llm.components import find_component_roots
from tickboard.llm.simhash import (
    SimHashSpec,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def expected_groups(rows, fingerprints):
    for group in reference_groups(fingerprints):
        min_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield from ((rows[i][0], fingerprints[i], min_id) for i in group)


def collect_unsigned_groups(groups_df):
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    bit_combinations = combinations([1 << bit for bit in range(64)], radius)
    differences = np.fromiter(map(sum, bit_combinations), np.uint64)
    masks = np.array(simhash.covering_masks(radius)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


def test_edge_cases_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + [
        (100 - n, f"{generate_text(9, 300)} {generate_text(n, n)}") for n in range(20)
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    corpus = documents(spark, rows)
    expected = list(expected_groups(rows, fingerprints))
    assert_same_rows(
        collect_unsigned_groups(find_near_duplicate_groups(corpus)), expected
    )

    deduped_df = drop_near_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    retained_indices = [
        rows.index((row.doc_id, row.text)) for row in deduped_df.collect()
    ]
    assert (
        len(retained_indices)
        == len(reference_groups(fingerprints))
        < len(set(fingerprints))
    )
    assert all(
        (rows[i][0], fingerprints[i], rows[i][0]) in expected for i in retained_indices
    )


def test_drops_duplicates_without_shuffling_text(spark, tmp_path):
    rows = [
        (7, generate_text(1)),
        (3, generate_text(1)),
        (5, generate_text(2)),
        (None, generate_text(2)),
        (9, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents")
    deduped_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/documents"))
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[1], rows[2], rows[4]])
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_tiling_skewed_buckets_preserves_edges(spark, monkeypatch, small_batches):
    # Each text is its own fingerprint, and only a few bits vary, so the buckets overflow.
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(20) << 7 for _ in range(150)]
    rows = list(enumerate(map(str, fingerprints)))
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, _: text.cast("long").alias("fingerprint")
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimHashSpec(tile_size=1)
    )
    assert 10 < len(reference_groups(fingerprints)) < 120
    assert_same_rows(
        collect_unsigned_groups(groups_df), expected_groups(rows, fingerprints)
    )


def test_long_chains_resolve_to_component_roots(spark):
    nodes = random.Random(1).sample(range(-500, 500), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert_same_rows(
        roots_df, [(node, min(c)) for c in chains for node in c if node != min(c)]
    )


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    hashes = simhash.fingerprint(F.lit(" Two\tWÖRDS ")), F.xxhash64(F.lit("two wÖrds"))
    assert len(set(spark.range(1).select(*hashes).first())) == 1


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, small_dir):
    rows = read_documents(small_dir)
    expected = expected_groups(rows, [reference_fingerprint(text) for _, text in rows])
    expected_hex = [
        (doc_id, f"{bits:016x}", min_id) for doc_id, bits, min_id in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected_hex)
