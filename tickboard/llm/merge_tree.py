"""Byte-pair merges driven by a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` in its low bits. Each
internal node stores the minimum of its children, so the root is the leftmost pair with the lowest
rank. A merge updates three leaves, each in logarithmic time, so a word of ``n`` bytes takes
``O(n log n)`` time, even for a megabyte of text without whitespace.
"""

from __future__ import annotations

import numpy as np

from tickboard.llm.arrays import sizes_to_offsets

_REMOVED = -1
_BATCHED_TREE_SIZES = (4, 8, 16, 32, 64, 128, 256)
_LEAVES_PER_BATCH = 64 * 1024


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` token ids, in ascending rank order."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._unmergeable = len(merges)
        self._rank = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        sorted_items = [*sorted(self._rank.items()), (2**63 - 1, self._unmergeable)]
        self._sorted_pairs, self._sorted_ranks = np.array(
            sorted_items, np.int64
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until none remain; return the new symbols and offsets.

        Short words are merged in vectorized batches, one tree per word. Long words are rare and
        are merged individually.
        """
        symbols = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        for n_leaves in _BATCHED_TREE_SIZES:
            bucket = np.flatnonzero((sizes >= n_leaves // 2) & (sizes < n_leaves))
            batch_size = _LEAVES_PER_BATCH // n_leaves
            columns = np.arange(n_leaves)
            for start in range(0, len(bucket), batch_size):
                words = bucket[start : start + batch_size]
                is_valid = columns < sizes[words, None]
                positions = (offsets[words, None] + columns)[is_valid]
                batch = np.full(is_valid.shape, _REMOVED)
                batch[is_valid] = symbols[positions]
                symbols[positions] = self._merge_side_by_side(batch)[is_valid]
        for word in np.flatnonzero(sizes >= _BATCHED_TREE_SIZES[-1]):
            positions = slice(offsets[word], offsets[word + 1])
            symbols[positions] = self._merge_alone(symbols[positions].tolist())
        keep_mask = symbols != _REMOVED
        return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[idx] == pairs, self._sorted_ranks[idx], self._unmergeable
        )

    def _merge_side_by_side(self, batch: np.ndarray) -> np.ndarray:
        """Merge one word per row. The last column is an empty sentinel in a circular linked list."""
        n_words, size = batch.shape
        columns = np.arange(size)
        unmergeable_key = self._unmergeable * size
        next_pos = np.tile((columns + 1) % size, (n_words, 1))
        prev_pos = np.tile((columns - 1) % size, (n_words, 1))
        trees = np.empty((n_words, 2 * size), np.int64)
        trees[:, size:] = (
            self._ranks(batch, np.roll(batch, -1, axis=1)) * size + columns
        )
        for node in range(size - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        nodes = trees.ravel()

        def update_leaf(
            words: np.ndarray, leaf: np.ndarray, rank: np.ndarray | int
        ) -> None:
            tree_offset = words * 2 * size
            node = size + leaf
            min_key = rank * size + leaf
            nodes[tree_offset + node] = min_key
            for _ in range(size.bit_length() - 1):
                min_key = np.minimum(min_key, nodes[tree_offset + (node ^ 1)])
                node = node >> 1
                nodes[tree_offset + node] = min_key

        words = np.arange(n_words)
        while len(words := words[trees[words, 1] < unmergeable_key]):
            rank, pos = np.divmod(trees[words, 1], size)
            predecessor = prev_pos[words, pos]
            removed = next_pos[words, pos]
            successor = next_pos[words, removed]
            merged = self._merged[rank]
            batch[words, pos], batch[words, removed] = merged, _REMOVED
            next_pos[words, pos], prev_pos[words, successor] = successor, pos
            update_leaf(words, removed, self._unmergeable)
            update_leaf(words, pos, self._ranks(merged, batch[words, successor]))
            update_leaf(
                words, predecessor, self._ranks(batch[words, predecessor], merged)
            )
        return batch

    def _merge_alone(self, word: list[int]) -> list[int]:
        size = 1 << len(word).bit_length()
        symbols = word + [_REMOVED] * (size - len(word))
        next_pos = [*range(1, size), 0]
        prev_pos = [size - 1, *range(size - 1)]

        def get_leaf_key(pos: int) -> int:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            return self._rank.get(pair, self._unmergeable) * size + pos

        tree = [0] * size + [get_leaf_key(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update_leaf(pos: int) -> None:
            node, min_key = size + pos, get_leaf_key(pos)
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node >> 1

        while tree[1] < self._unmergeable * size:
            rank, pos = divmod(tree[1], size)
            removed = next_pos[pos]
            successor = next_pos[removed]
            symbols[pos], symbols[removed] = int(self._merged[rank]), _REMOVED
            next_pos[pos], prev_pos[successor] = successor, pos
            for changed_pos in (removed, prev_pos[pos], pos):
                update_leaf(changed_pos)
        return symbols[: len(word)]
