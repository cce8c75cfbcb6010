import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    read_documents,
)
from tests.support import assert_same_rows
from tickboard.llm import queries
from tickboard.llm.elias_fano import EliasFano
from tickboard.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tickboard.llm.token_files import TokenShard, read_token_files, write_token_files
from tickboard.llm.tokenization import (
    DocumentEncoder,
    WordCache,
    resolve_tokenizer_path,
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)), st.integers(1, 300))
def test_elias_fano_round_trip(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    deserialized = EliasFano.read(io.BytesIO(EliasFano.of(values).to_bytes()))
    indices = np.random.default_rng(0).permutation(len(values))
    assert np.array_equal(deserialized.at(indices), values[indices])


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    bits_per_value = 8 * len(EliasFano.of(values).to_bytes()) / len(values)
    assert bits_per_value < 2.2 + np.log2(values[-1] / len(values))


def test_elias_fano_rejects_unsorted_values_and_out_of_range_index():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).at([2])


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encoder_matches_reference_with_cold_and_warm_cache(name):
    encoder = DocumentEncoder(resolve_tokenizer_path(name), end_id=70_000)
    for rows in (EDGE_CASE_ROWS[2:4], EDGE_CASE_ROWS, EDGE_CASE_ROWS[::-1]):
        ids, offsets = encoder.encode(pa.array([text or "" for _, text in rows]))
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
            [*tokens, 70_000] for tokens in reference_token_ids(rows, name)
        ]


def test_encodes_all_words_when_cache_is_full():
    cache, cache_misses = WordCache(capacity=20), []

    def encode_uppercase(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.binary())

    for words in ([b"aa", b"bb", b"aa"], [b"cc", b"aa"], [b"cc", b"bb"]):
        assert cache.encode(pa.array(words), encode_uppercase).to_pylist() == [
            word.upper() for word in words
        ]
    assert cache_misses == [b"aa", b"bb", b"cc", b"cc"]


def test_edge_cases_round_trip_sorted_and_contiguous(spark, tmp_path, small_batches):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        100,
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (row[0], packed([*ids, 2]))
        for row, ids in zip(EDGE_CASE_ROWS, reference_token_ids(EDGE_CASE_ROWS))
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    files = sorted(tmp_path.glob("*/*.tokens"))
    all_tokens = np.concatenate([np.fromfile(file, "<u2") for file in files])
    assert len(files) > 2 and packed(all_tokens) == b"".join(row.ids for row in actual)
    assert packed(TokenShard(str(files[0].with_suffix("")))[1]) == actual[1].ids


def test_writes_empty_input_and_rejects_existing_output(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_token_shards_query_matches_reference(spark, small_dir):
    rows = sorted(read_documents(small_dir))
    ids_with_eos = [[*ids, 2] for ids in reference_token_ids(rows)]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(packed(ids)))
        for (doc_id, _), ids, start in zip(
            rows, ids_with_eos, accumulate(map(len, ids_with_eos), initial=0)
        )
    ]
    assert_same_rows(queries.token_shards(spark, small_dir), expected)
