"""Word tokenization and feature hashing for sequence tagging."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickboard.llm.arrays import sizes_to_offsets

FEATURE_BITS = 21

_PREFIX_LENGTHS = range(3, 9)
_SUFFIX_LENGTH = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class WordFeatures(NamedTuple):
    """Each word's text index, code point offsets within that text, and column of hashed features.

    The features are the prefixes of three to eight characters, which let related word forms share
    weights, followed by the word itself. ``identity`` is the word's full hash.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    identity: np.ndarray

    @property
    def follows(self) -> np.ndarray:
        """Whether each word is in the same text as the previous word."""
        return np.diff(self.row, prepend=-1) == 0


def split_words(texts: list[str]) -> WordFeatures:
    """Tokenize texts into Unicode alphanumeric runs and compute case-insensitive features."""
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    lowercase_table = np.zeros(max(int(code_points.max()), 127) + 1, np.uint32)
    for code_point in [*range(128), *np.unique(code_points[code_points > 127])]:
        lowercase_table[code_point] = chr(code_point).isalnum() and ord(
            chr(code_point).lower()[0]
        )
    chars = lowercase_table.take(code_points)
    start, end = (np.flatnonzero(np.diff(chars > 0)) + 1).reshape(-1, 2).T.copy()

    def get_feature_ids() -> np.ndarray:
        return (hashes >> 64 - FEATURE_BITS).astype(np.int32)

    # Indices beyond either end of a word are clamped to the adjacent zero separator.
    hashes, features = np.ones(len(start), np.uint64), []
    for length in range(1, _PREFIX_LENGTHS.stop):
        hashes = (
            hashes ^ chars[np.minimum(start + (length - 1), end)]
        ) * _HASH_MULTIPLIER
        if length in _PREFIX_LENGTHS:
            features.append(get_feature_ids())
    for length in range(1, _SUFFIX_LENGTH + 1):
        hashes = (
            hashes ^ chars[np.maximum(end - length, start - 1)]
        ) * _HASH_MULTIPLIER

    text_start = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, text_start)))
    offset = text_start[row]
    return WordFeatures(
        row,
        start - offset,
        end - offset,
        np.stack([*features, get_feature_ids()]),
        hashes,
    )
