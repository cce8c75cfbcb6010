"""Byte-level BPE encoding and decoding of a corpus, from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from tickboard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    split_batches_by_text_size,
)
from tickboard.llm.frames import (
    make_batch_udf,
    doc_id,
    broadcast_to_workers,
    sanitize_text,
)
from tickboard.llm.merge_tree import MergeTable
from tickboard.llm.tokenization import WordCache

# The byte-level pre-tokenizer pattern, applied after non-ASCII characters have been replaced with
# placeholders for their character class. 0x80 marks a continuation byte of a whitespace character.
_WORD = re.compile(
    rb" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\sA-Za-z0-9]+|[\s\x80]+(?!\S)|[\s\x80]+"
)
_LETTER, _DIGIT, _OTHER, _SPACE, _MORE_SPACE = b"a0#\t\x80"

# Bytes that map to their own code point in the vocabulary. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHUNK_BYTES = 4 * 1024 * 1024


def encode_documents(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents without a shuffle, returning ``doc_id``, ``n_tokens`` and ``ids``.

    ``with_decoded`` adds ``decoded``, the text decoded from the ids, for round-trip validation.
    No special tokens, truncation or padding are applied, regardless of text or word length.

    Returns one row per input row, preserving duplicate rows and duplicate or null document ids.
    Null or empty text yields no tokens. Pairs of equal rank are merged leftmost first. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    codec = broadcast_to_workers(documents.sparkSession, BytePairCodec(tokenizer_path))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _CHUNK_BYTES):
            flat_ids, offsets = codec.value.encode(batch["text"])
            ids = to_binary_array(flat_ids, offsets)
            decoded = {"decoded": codec.value.decode(ids)} if with_decoded else {}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                    **decoded,
                }
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return documents.select(doc_id(), sanitize_text()).mapInArrow(
        encode_batches, schema
    )


def decode_token_ids(
    spark: SparkSession, ids: Column | str, tokenizer_path: str
) -> Column:
    """Decode a column of token ids to text, including special tokens.

    Nulls decode to empty strings, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = broadcast_to_workers(spark, BytePairCodec(tokenizer_path))
    return make_batch_udf(
        lambda values: codec.value.decode(values), "string", _CHUNK_BYTES
    )(ids)


class BytePairCodec:
    """Batch BPE encoder and decoder. Broadcast it so that each worker reuses its word cache."""

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_to_char = {byte: chr(byte) for byte in _VISIBLE_BYTES}
        byte_to_char |= {
            byte: chr(0x100 + index) for index, byte in enumerate(remapped_bytes)
        }
        char_to_byte = {character: byte for byte, character in byte_to_char.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )

        self._byte_ids = np.array(
            [vocabulary[byte_to_char[byte]] for byte in range(256)]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {id_: content for content, id_ in self._added.items()}
        for token, id_ in vocabulary.items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = bytes(map(char_to_byte.__getitem__, token))
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )
        self._splitter = _WordSplitter(list(self._added))
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a flat array of token ids and per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._splitter.bounds(data, text_offsets)
        encoded = self._cache.encode(
            to_binary_array(data, word_offsets), self._encode_words
        )
        ids, id_offsets = flatten_bytes(encoded)
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each value in a binary column of token ids to text."""
        data, id_offsets = flatten_bytes(ids)
        clipped_ids = np.minimum(data.view("<u4"), len(self._spellings) - 1)
        token_bytes, token_offsets = flatten_bytes(self._spellings.take(clipped_ids))
        texts = to_binary_array(token_bytes, token_offsets[id_offsets // 4]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        for content, id_ in self._added.items():
            if (idx := words.index(content).as_py()) >= 0:
                (
                    symbols[offsets[idx]],
                    keep_mask[offsets[idx] + 1 : offsets[idx + 1]],
                ) = (id_, False)
        ids, id_offsets = self._merges.merge(
            symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]
        )
        return to_binary_array(ids.astype("<u4"), id_offsets)


class _WordSplitter:
    """Pre-tokenizes UTF-8 into added tokens and words. Merges never cross word boundaries."""

    def __init__(self, added_tokens: list[bytes]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._stand_in = np.zeros(0x110000, np.uint8)

    def bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the words in all texts."""
        raw = data.tobytes()
        masked = self._with_stand_ins(data)
        sizes = []
        for start, end in pairwise(text_offsets.tolist()):
            for token in self._added.finditer(raw, start, end):
                sizes += map(
                    len, [*_WORD.findall(masked, start, token.start()), token[0]]
                )
                start = token.end()
            sizes += map(len, _WORD.findall(masked, start, end))
        return sizes_to_offsets(sizes)

    def _with_stand_ins(self, data: np.ndarray) -> bytes:
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._stand_in[code_points] == 0]):
            self._stand_in[code_point] = _character_class(chr(code_point))
        is_lead_byte = data[non_ascii] >= 0xC0
        classes = self._stand_in[code_points][np.cumsum(is_lead_byte) - 1]
        masked = data.copy()
        masked[non_ascii] = np.where(
            (classes == _SPACE) & ~is_lead_byte, _MORE_SPACE, classes
        )
        return masked.tobytes()


def _character_class(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        kind
        for kind in (_LETTER, _DIGIT, _OTHER)
        if len(split(chr(kind) + character)) == 1
    )
    return next(matches, _SPACE)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
