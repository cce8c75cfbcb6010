import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tickboard.llm import queries
from tickboard.llm.crf import fit_chain, forward_backward
from tickboard.llm.toxicity import score_toxicity, train_toxicity

# Made-up insults.
INSULTS = ["grobnak", "grobnish", "wexxer"]


def create_labels_df(spark, rows, schema="doc_id long, toxic int"):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("n_tokens", range(1, 10))
def test_marginals_match_brute_force(n_tokens):
    emissions = np.random.default_rng(n_tokens).normal(0, 2, n_tokens)
    has_prev = np.arange(n_tokens) % 5 != 0
    tags = np.array(list(product([0, 1], repeat=n_tokens)))
    continuations = tags * np.roll(tags, 1, axis=1) * has_prev
    weights = np.exp(tags @ emissions + 1.3 * continuations.sum(axis=1))
    actual = forward_backward(emissions, 1.3, has_prev)
    assert actual.inside == pytest.approx(weights @ tags / weights.sum())
    assert actual.continues == pytest.approx(weights @ continuations / weights.sum())
    assert actual.log_partition == pytest.approx(np.log(weights.sum()))


def test_batched_chains_are_independent():
    emissions = np.random.default_rng(0).normal(0, 2, 77 * 13)
    has_prev = np.arange(77 * 13) % 77 > 0
    expected = [
        forward_backward(chain, 2.0, has_prev[:77]).inside
        for chain in np.split(emissions, 13)
    ]
    assert forward_backward(emissions, 2.0, has_prev).inside == pytest.approx(
        np.concatenate(expected)
    )


def test_long_chains_with_extreme_emissions_are_numerically_stable():
    emissions = np.repeat([-900.0, 900.0, -900.0], 40_000)
    inside_probs = forward_backward(
        emissions, 5.0, np.arange(len(emissions)) > 0
    ).inside
    assert np.allclose(inside_probs, emissions > 0)


def test_crf_learns_context_dependent_toxicity():
    word_ids = np.tile([0, 1, 2, 0, 0, 2, 0], 50)
    is_inside = np.tile([False, True, True, False, False, False, False], 50)
    has_prev = np.arange(len(word_ids)) > 0
    model = fit_chain(np.arange(3)[None], word_ids, has_prev, is_inside, 3)
    assert np.array_equal(
        model.marginals(word_ids[None], has_prev).inside > 0.5, is_inside
    )


def test_learns_spans_from_document_labels(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(100, 400):
        insults = rng.choices(INSULTS, k=2) if doc_id % 5 == 0 else []
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, 30),
                        *insults,
                        generate_text(-doc_id * 7, 30),
                    ]
                ),
            )
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(100, 0), (101, None), (None, 1), (9999, 1), (2, 0), (3, 0), labels[5]]
    model = train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), create_labels_df(spark, labels)
    )

    toxic_text = (
        f"🙂 {generate_text(7)}, GROBNAK wexxer! {generate_text(8, 3000)} grobnish"
    )
    scored = score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, (99, toxic_text)]), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    for row in scored:
        assert (0.5 < row.score <= 1) if row.doc_id == 99 else (0 <= row.score < 0.3)
        span_texts = [toxic_text[start:end] for start, end in row.spans]
        assert span_texts == (
            ["GROBNAK wexxer", "grobnish"] if row.doc_id == 99 else []
        )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_learns_spans_from_annotations(spark):
    rows = [
        (n, f"you wexxer {generate_text(n, 20)}" if n % 2 else generate_text(n, 20))
        for n in range(80)
    ]
    labels = [(n, n % 2, [(4, 10)] * (n % 2)) for n in range(80)]
    schema = "doc_id long, toxic int, spans array<struct<start: int, end: int>>"
    model = train_toxicity(
        documents(spark, rows), create_labels_df(spark, labels, schema)
    )
    assert model.judge(pa.array(["you wexxer"]))[0]["spans"].as_py() == [
        {"start": 4, "end": 10}
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["none", "only clean"])
def test_scores_are_low_without_toxic_examples(spark, labels):
    model = train_toxicity(
        documents(spark, EDGE_CASE_ROWS), create_labels_df(spark, labels)
    )
    predictions = model.judge(pa.array(["", generate_text(1)])).to_pylist()
    assert all(
        prediction["score"] < 0.3 and not prediction["spans"]
        for prediction in predictions
    )


def test_held_out_recall_and_precision(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels = dict(read_table_rows(sf_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, sf_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out_rows)
    assert true_positives > 0.85 * sum(labels[row.doc_id] for row in held_out_rows)
    assert true_positives > 0.9 * sum(row.predicted for row in held_out_rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (zlib.crc32(b"%d" % doc_id) % 4 == 2)}
        for doc_id, toxic in read_table_rows(small_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    before_df, after_df = (
        queries.toxicity_scores(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())
