"""Batch tokenization with a cache that avoids re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tickboard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    parts,
)

CACHE_BYTES = 64 * 1024 * 1024

_BYTES_PER_CALL = 2048

# Tokenizer pipeline steps that never operate across whitespace. The pre-tokenizers also drop it.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Cache of token ids by word, stored in two Arrow arrays capped at about ``capacity`` bytes.

    A full cache accepts no new words. Frequent words appear early, so they are cached by then.
    """

    def __init__(self, capacity: int = CACHE_BYTES):
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self, words: pa.Array, encode_misses: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids, calling ``encode_misses`` on distinct uncached words."""
        dict_array = words.dictionary_encode()
        dict_idx = (
            pc.index_in(self._words, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dict_idx >= 0)
        take_idx = np.full(len(dict_array.dictionary), -1)
        take_idx[dict_idx[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(take_idx < 0)
        take_idx[misses] = len(hits) + np.arange(len(misses))

        new_words = dict_array.dictionary.take(misses)
        new_ids = encode_misses(new_words)
        ids = pa.concat_arrays([self._ids.take(hits), new_ids]).take(take_idx)
        if self._words.nbytes + self._ids.nbytes < self._capacity:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(dict_array.indices)


class DocumentEncoder:
    """Encodes texts with the ``tokenizers`` library and appends ``end_id`` to each.

    No other special tokens are added, and truncation and padding are disabled. If the tokenizer
    encodes words independently, a :class:`WordCache` is used, which does not affect the output.
    Broadcast the encoder so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._is_wordwise = _supports_wordwise_encoding(json.loads(self._definition))
        self._end_id = end_id
        self._cache = WordCache()
        max_token_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        ids, offsets = (
            self._by_word(texts) if self._is_wordwise else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._is_wordwise:
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(encoded).astype(self.dtype), sizes_to_offsets(
            list(map(len, encoded))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.binary())
        data, offsets = flatten_bytes(self._cache.encode(words, self._encode_words))
        return (
            data.view(self.dtype),
            offsets[word_lists.offsets.to_numpy()] // self.dtype.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per tokenizer call, using a dedicated newline token as a delimiter."""
        encoded_batches = [
            self._ids(b"\n".join([*words[batch_slice].to_pylist(), b""]).decode())
            for batch_slice in parts(byte_lengths(words), _BYTES_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded_batches])
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        sizes = np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        return to_binary_array(
            ids[~is_delimiter].astype(self.dtype), sizes_to_offsets(sizes)
        )


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(content.split() == [content] for content in added_tokens)
        and not config["model"].get("dropout")
    )
