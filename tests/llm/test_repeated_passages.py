import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_repeats,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows
from tickboard.llm import queries
from tickboard.llm.repeated_passages import (
    PassageSpec,
    find_repeated_passages,
    remove_repeated_passages,
)
from tickboard.llm.suffix_routes import compute_window_anchors
from tickboard.llm.suffix_sort import sort_suffixes

PIECES = [b"\0", b"\xff", b"a", b"ab" * 9, b"a" * 30, b"a passage that repeats often"]
REPETITIVE_BYTES = st.lists(st.sampled_from(PIECES), min_size=1, max_size=60).map(
    b"".join
)


def assert_matches_reference(spark, rows, spec):
    results = find_repeated_passages(documents(spark, rows), spec).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in results
    ]
    assert_same_rows(actual, reference_repeats(rows, spec.min_bytes))


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_BYTES, st.integers(1, 70), st.integers(1, 4))
def test_sorts_suffixes_up_to_depth(text, depth, n_buckets):
    text += bytes(depth)
    buckets = np.array_split(np.arange(len(text) - depth + 1), n_buckets)
    data = np.frombuffer(text, np.uint8)
    sizes = np.array(list(map(len, buckets)))
    suffixes, run_offsets = sort_suffixes(data, np.concatenate(buckets), sizes, depth)
    key_by_suffix = {
        i: (n, text[i : i + depth]) for n, bucket in enumerate(buckets) for i in bucket
    }
    keys = [key_by_suffix[i] for i in suffixes]
    assert keys == sorted(key_by_suffix.values()) and sorted(suffixes) == list(
        key_by_suffix
    )
    boundaries = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
    assert run_offsets.tolist() == [0, *boundaries, len(keys)]


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 70))
def test_anchor_depends_only_on_its_window(text, length):
    data = np.frombuffer(text[:150] + bytes(length), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    expected = [compute_window_anchors(window, length).item() for window in windows]
    assert compute_window_anchors(data, length).tolist() == expected


def test_edge_cases_and_min_length_boundary(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=200))
    rows = EDGE_CASE_ROWS + [
        (20, passage),
        (21, f"<{passage[:49]}>{passage[60:110]}"),
        (22, passage[100:150] + passage[:50]),
        (23, passage[:25]),
        (24, passage[25:50]),
        (25, generate_text(4, 9000)),
        (26, "a" * 40_000),
    ]
    assert_matches_reference(spark, rows, PassageSpec())


@pytest.mark.parametrize("length", [5, 50])
def test_splitting_skewed_buckets_preserves_matches(spark, length):
    rng = random.Random(length)
    words = generate_text(1, 60).split()
    edited = [
        " ".join(word for word in words if rng.random() > 0.04) for _ in range(60)
    ]
    embedded = [
        f"{generate_text(n, 4)} {generate_text(2, 12)} {generate_text(n + 99, 4)}"
        for n in range(60)
    ]
    texts = edited + embedded + [generate_text(3)] * 60
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    assert_matches_reference(
        spark, rows, PassageSpec(length, 3000, suffixes_per_sort=300)
    )


def test_removal_preserves_utf8_boundaries_and_schema(spark):
    shared = generate_text(1, 20)
    rows = [(1, f"é{shared}é"), (2, f"x©{shared}èy"), (3, shared)]
    rows += [(4, None), (5, ""), (None, shared)]
    corpus = documents(spark, rows).withColumn("n_chars", F.lit(-1))
    deduped_df = remove_repeated_passages(corpus)
    assert deduped_df.dtypes == corpus.dtypes
    expected = [rows[0], (2, "xy"), *rows[3:]]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_chars", "kept"),
        [
            (doc_id, text, None if text is None else len(text), "extra")
            for doc_id, text in expected
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, None)]], ids=["empty", "no windows"]
)
def test_input_without_windows(spark, rows):
    assert_matches_reference(spark, rows, PassageSpec())


def test_repeated_passages_query_matches_reference(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in reference_repeats(
            read_documents(small_dir)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
