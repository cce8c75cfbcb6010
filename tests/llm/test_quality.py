import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_signals,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, collect_rows
from tickboard.llm import queries
from tickboard.llm.quality import (
    fit_beta_prior,
    extract_host,
    evaluate_document_quality,
    filter_by_quality,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_signals_match_reference(spark):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices("aab#  \n", k=n))) for n in range(10, 150)
    ]
    signals_df = evaluate_document_quality(documents(spark, rows)).select(
        "doc_id", *SIGNALS
    )
    assert_same_rows(
        signals_df, [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on a 32-bit hash.
    text = " ".join(f"w{i}" for i in range(300_000))
    assert (
        evaluate_document_quality(documents(spark, [(1, text)])).first().n_repeat_words
        == 0
    )


def test_rejects_only_hosts_with_enough_failures(spark):
    counts_by_host = {f"site{n}.example": (20, n % 4) for n in range(12)}
    counts_by_host |= {"https://www.Spam.example/x": (3, 80), "unlucky.example": (1, 2)}
    counts_by_host[None] = 1, 50
    pages = [
        (host, text)
        for host, (n_clean, n_spam) in counts_by_host.items()
        for text in [generate_text(7)] * n_clean + ["buy $$$ now"] * n_spam
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(pages)]
    corpus = documents(spark, rows, source=[host for host, _ in pages])
    passing_rows = (
        evaluate_document_quality(corpus).filter("size(failed_rules) = 0").collect()
    )
    assert {row.host for row in passing_rows if not row.kept} == {"spam.example"}
    rates = {row.host: row.host_failure_rate for row in passing_rows}
    assert (
        0 < rates["site0.example"] < rates["unlucky.example"] < 2 / 3
        and rates[None] is None
    )

    valid_df = filter_by_quality(corpus)
    assert valid_df.columns == corpus.columns
    assert_same_rows(
        valid_df.select("doc_id"), [(row.doc_id,) for row in passing_rows if row.kept]
    )


def test_beta_prior_recovers_true_rate_distribution(spark):
    rng = np.random.default_rng(3)
    n_documents = rng.integers(2, 60, 4000)
    n_failed = rng.binomial(n_documents, rng.beta(2, 8, len(n_documents)))
    host_counts = zip(n_documents.tolist(), n_failed.tolist())
    counts_df = spark.createDataFrame(host_counts, ["n_documents", "n_failed"])
    assert fit_beta_prior(counts_df, 1000) == pytest.approx((0.2, 10), rel=0.1)
    assert fit_beta_prior(counts_df.limit(1), 1000)[1] == 1000


def test_reports_failed_rule_names(spark):
    texts = {
        "too_short": generate_text(1, 49),
        "repeated_words": f"{generate_text(1, 30)} {generate_text(1, 30)}",
        "repeated_lines": generate_text(1, 200) + "\nmenu" * 5,
        "symbols": generate_text(1).replace(" ", "# "),
        "shouting": generate_text(1).upper(),
    }
    quality_df = evaluate_document_quality(
        documents(spark, list(enumerate(texts.values())))
    ).orderBy("doc_id")
    assert [row.failed_rules for row in quality_df.collect()] == [
        [name] for name in texts
    ]


def test_extracts_host_from_urls_and_source_names(spark):
    hosts = {
        "HTTPS://me@WWW.A.example:80/b?c": "a.example",
        "a.example./b": "a.example",
        "http://[::1]:80": "[::1]",
        " crawl7 ": "crawl7",
        "": None,
    }
    origins_df = spark.createDataFrame([(origin,) for origin in hosts], "origin string")
    assert (
        dict(collect_rows(origins_df.select("origin", extract_host(F.col("origin")))))
        == hosts
    )


def test_empty_input(spark):
    assert evaluate_document_quality(documents(spark, [])).collect() == []


def test_host_quality_query_uses_no_python_udfs(spark, small_dir, monkeypatch):
    monkeypatch.delattr("pyspark.sql.udf._wrap_function")
    result_df = queries.host_quality(spark, small_dir)
    signal_rows = [
        (doc_id, *reference_signals(text)) for doc_id, text in read_documents(small_dir)
    ]
    expected = [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in signal_rows
    ]
    assert_same_rows(result_df.select("doc_id", *SIGNALS, "base_failed"), expected)
    assert (
        result_df.filter("base_failed AND kept").isEmpty()
        and result_df.filter("kept").count() > 140
    )
