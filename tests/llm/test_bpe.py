import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    read_documents,
)
from tests.support import assert_same_rows
from tickboard.llm import queries
from tickboard.llm.arrays import sizes_to_offsets
from tickboard.llm.bpe import BytePairCodec, decode_token_ids, encode_documents
from tickboard.llm.merge_tree import MergeTable
from tickboard.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tickboard.llm.tokenization import resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [*" \n\t'sa1#\x1c\x85\xa0 é中٣🙂", "'ll", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


def test_merges_leftmost_lowest_rank_pair_first():
    merges = [
        (0, 0, 2),
        (0, 1, 3),
        (2, 2, 4),
        (1, 2, 5),
        (3, 3, 6),
        (2, 0, 7),
        (1, 1, 8),
    ]

    def reference_merge(word):
        for left, right, merged in merges:
            for i in range(len(word) - 1):
                if word[i : i + 2] == [left, right]:
                    return reference_merge([*word[:i], merged, *word[i + 2 :]])
        return word

    rng = random.Random(0)
    words = [
        rng.choices([0, 0, 1], k=size) for size in [*range(70), 127, 128, 255, 256, 512]
    ]
    symbols = np.array([symbol for word in words for symbol in word])
    merged, offsets = MergeTable(merges).merge(
        symbols, sizes_to_offsets(list(map(len, words)))
    )
    actual = [word_ids.tolist() for word_ids in np.split(merged, offsets[1:-1])]
    assert actual == list(map(reference_merge, words))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 260) | st.integers(50_250, 50_260) | st.integers(0, 2**32 - 1)
    )
)
def test_decode_matches_reference_tokenizer(codec, library, ids):
    (text,) = codec.decode(pa.array([packed(ids)])).to_pylist()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_dataframe_round_trip(spark, rows):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = encode_documents(documents(spark, rows), path)
    expected = [
        (doc_id, len(ids), packed(ids), text or "")
        for (doc_id, text), ids in zip(rows, reference_token_ids(rows, BYTE_TOKENIZER))
    ]
    assert_same_rows(
        encoded_df.withColumn("text", decode_token_ids(spark, "ids", path)), expected
    )


def test_bpe_round_trip_query_matches_reference(spark, small_dir):
    rows = read_documents(small_dir)
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (packed(ids), text.encode())),
        )
        for (doc_id, text), ids in zip(rows, reference_token_ids(rows, BYTE_TOKENIZER))
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
