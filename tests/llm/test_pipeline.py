import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    generate_text,
)
from tests.support import assert_same_rows
from tickboard.llm.frames import materialize


def test_pipeline_applies_all_stages(spark, tmp_path):
    passage = generate_text(1, 60)
    bodies = [generate_text(seed, 300) for seed in range(2, 6)]
    texts = {
        1: bodies[0],
        2: "too short",
        3: bodies[0],
        4: f"{bodies[0]} extra",
        5: f"{bodies[1]} {passage}",
        6: f"{passage}\n{bodies[2]}",
        # Fake credential.
        7: f"{bodies[3]} password = 'not-a-real-password'",
        8: None,
    }
    table = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "source": ["site"] * len(texts),
    }
    pq.write_table(pa.table(table), tmp_path / "documents.parquet")
    cleaned = [
        (1, bodies[0]),
        (5, texts[5]),
        (6, f"\n{bodies[2]}"),
        (7, f"{bodies[3]} password = '[SECRET]'"),
    ]
    expected = [
        (doc_id, packed([*ids, 1]))
        for (doc_id, _), ids in zip(cleaned, reference_token_ids(cleaned))
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"), expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, name, rows):
    corpus = documents(spark, rows)
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, corpus, ""), name)
    assert result_df.isEmpty() == (not rows)
    assert name == "packing" or result_df.dtypes == corpus.dtypes
