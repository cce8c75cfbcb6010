"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), batched over many small groups.

Multikey quicksort orders the suffixes by their first few bytes, which leaves ties only in repeated
text. Each tied group is then inserted into a blind trie. The trie stores only branch positions, so
a long common prefix is read once per suffix instead of once per comparison.

Both phases are vectorized across all active ranges or tries.
"""

from __future__ import annotations

import numpy as np

from tickboard.llm.arrays import sizes_to_offsets, sliding_uint64_keys, ranges

SHALLOW_BYTES = 16


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, group_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of ``data`` by their first ``depth`` bytes. Each must be at least that long.

    ``positions`` lists the suffixes group by group, and each group is sorted independently. Returns
    the suffix array and the offsets of its runs of suffixes with the same ``depth``-byte prefix.
    """
    unused_bits = 8 * max(8 - depth, 0)
    words = sliding_uint64_keys(data) >> unused_bits << unused_bits
    # The last word overlaps the previous one to avoid reading past the depth.
    offsets = [max(min(offset, depth - 8), 0) for offset in range(0, depth, 8)]
    shallow_offsets = offsets[: SHALLOW_BYTES // 8]
    deep_offsets = offsets[SHALLOW_BYTES // 8 :]

    suffixes = positions.copy()
    rng = np.random.default_rng(0)
    is_boundary = np.zeros(len(suffixes) + 1, bool)
    is_boundary[sizes_to_offsets(group_sizes)] = True
    starts = sizes_to_offsets(group_sizes)[:-1]
    sizes = group_sizes
    for offset in shallow_offsets:
        if (tied := sizes > 1).any():
            starts, sizes = _quicksort(
                suffixes, words[offset:], starts[tied], sizes[tied], rng
            )
            is_boundary[starts] = True
    if deep_offsets and (tied := sizes > 1).any():
        tied_idx = ranges(starts[tied], sizes[tied])
        tries = _BlindTries(words, deep_offsets, suffixes[tied_idx], sizes[tied])
        tries.insert_all(rng)
        ranks = tries.leaf_places(sizes_to_offsets(sizes[tied])[:-1])
        suffixes[tied_idx] = suffixes[tied_idx[np.argsort(ranks, kind="stable")]]
        is_boundary[tied_idx[ranks]] = True
    return suffixes, np.flatnonzero(is_boundary)


def _quicksort(
    suffixes: np.ndarray,
    words: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of ``suffixes`` in place by one 64-bit word and return the equal-key ranges.

    Each step does a three-way partition of every range around a pivot. The lower and upper
    partitions are split again; the equal partition is left to be sorted by the next word.
    """
    items = suffixes[ranges(starts, sizes)]
    keys, ties = words[items], []
    while len(sizes):
        offsets = sizes_to_offsets(sizes)[:-1]
        first = keys[offsets]
        last = keys[offsets + sizes - 1]
        sample = keys[offsets + (sizes * rng.random()).astype(np.int64)]
        pivots = np.repeat(
            np.clip(sample, np.minimum(first, last), np.maximum(first, last)), sizes
        )
        is_less, is_greater = keys < pivots, keys > pivots
        n_less = np.add.reduceat(is_less, offsets, dtype=np.int32)
        n_greater = np.add.reduceat(is_greater, offsets, dtype=np.int32)
        ties.append(
            (starts + n_less, sizes - n_less - n_greater, items[is_less == is_greater])
        )

        unsorted_idx = np.concatenate(
            [np.flatnonzero(is_less), np.flatnonzero(is_greater)]
        )
        items = items[unsorted_idx]
        keys = keys[unsorted_idx]
        starts = np.concatenate([starts, starts + sizes - n_greater])
        sizes = np.concatenate([n_less, n_greater])
        nonempty_idx = np.flatnonzero(sizes)
        starts = starts[nonempty_idx]
        sizes = sizes[nonempty_idx]
    starts, sizes, items = map(np.concatenate, zip(*ties))
    suffixes[ranges(starts, sizes)] = items
    return starts, sizes


class _BlindTries:
    """One binary blind trie per group of suffixes, stored in shared arrays.

    Suffixes are identified by index. ``_target`` maps each edge to a node: ``~i`` is the leaf of
    suffix ``i``, and ``i`` is the branch node created by inserting suffix ``i``. The root edges
    come first, followed by two edges per branch node.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: list[int],
        positions: np.ndarray,
        sizes: np.ndarray,
    ):
        self._words = words
        self._offsets = offsets
        self._positions = positions
        self._n_tries = len(sizes)
        self._end_bit = 8 * offsets[-1] + 64
        self._trie = np.repeat(np.arange(len(sizes)), sizes)
        self._leaf = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
        self._branch_bit = np.zeros(len(positions), np.int64)
        self._target = np.zeros(len(sizes) + 2 * len(positions), np.int64)
        self._target[: len(sizes)] = ~sizes_to_offsets(sizes)[:-1]

    def insert_all(self, rng: np.random.Generator) -> None:
        """Insert each suffix by descending to a leaf and branching at the first differing bit.

        Equal suffixes share a leaf. If several suffixes would split the same edge, one is chosen
        at random and the others are retried.
        """
        pending = np.flatnonzero(self._leaf != np.arange(len(self._leaf)))
        edge_owner = np.empty_like(self._target)
        while len(pending):
            edges = self._descend(pending, np.full(len(pending), self._end_bit))
            self._leaf[pending] = ~self._target[edges]
            bits = self._first_difference(pending, self._leaf[pending])
            mismatch_idx = rng.permutation(np.flatnonzero(bits < self._end_bit))
            pending = pending[mismatch_idx]
            bits = bits[mismatch_idx]
            edges = self._descend(pending, bits)
            edge_owner[edges] = pending
            is_selected = edge_owner[edges] == pending
            self._split(edges[is_selected], pending[is_selected], bits[is_selected])
            pending = pending[~is_selected]

    def leaf_places(self, trie_starts: np.ndarray) -> np.ndarray:
        """Return the start offset of each suffix's leaf in an in-order traversal of the tries."""
        levels = []
        leaf_edges_by_level = []
        edges = np.arange(self._n_tries)
        while len(edges):
            is_branch = self._target[edges] >= 0
            left = self._left_edge(self._target[edges[is_branch]])
            levels.append((edges[is_branch], left))
            leaf_edges_by_level.append(edges[~is_branch])
            edges = np.concatenate([left, left + 1])
        leaf_edges = np.concatenate(leaf_edges_by_level)
        leaves = ~self._target[leaf_edges]

        subtree_size = np.zeros_like(self._target)
        start = np.zeros_like(self._target)
        subtree_size[leaf_edges], start[: self._n_tries] = (
            np.bincount(self._leaf)[leaves],
            trie_starts,
        )
        for parent, left in reversed(levels):
            subtree_size[parent] = subtree_size[left] + subtree_size[left + 1]
        for parent, left in levels:
            start[left], start[left + 1] = (
                start[parent],
                start[parent] + subtree_size[left],
            )
        leaf_offsets = np.zeros_like(self._leaf)
        leaf_offsets[leaves] = start[leaf_edges]
        return leaf_offsets[self._leaf]

    def _left_edge(self, branches: np.ndarray) -> np.ndarray:
        return self._n_tries + 2 * branches

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        word = self._words[self._positions[suffixes] + (bits >> 3)].view(np.int64)
        return word >> (63 - (bits & 7)) & 1

    def _descend(self, suffixes: np.ndarray, end_bits: np.ndarray) -> np.ndarray:
        """Return the edge each suffix reaches by following the branches before its end bit."""
        edges = self._trie[suffixes]
        active = np.arange(len(suffixes))
        while len(active := active[self._target[edges[active]] >= 0]):
            branches = self._target[edges[active]]
            can_descend = self._branch_bit[branches] < end_bits[active]
            active = active[can_descend]
            branches = branches[can_descend]
            side = self._bit(suffixes[active], self._branch_bit[branches])
            edges[active] = self._left_edge(branches) + side
        return edges

    def _split(self, edges: np.ndarray, suffixes: np.ndarray, bits: np.ndarray) -> None:
        left = self._left_edge(suffixes)
        side = self._bit(suffixes, bits)
        self._target[left + side], self._target[left + 1 - side] = (
            ~suffixes,
            self._target[edges],
        )
        self._target[edges] = self._leaf[suffixes] = suffixes
        self._branch_bit[suffixes] = bits

    def _first_difference(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        positions = self._positions[suffixes]
        other_positions = self._positions[other_suffixes]
        bits = np.full(len(suffixes), self._end_bit)
        for offset in reversed(self._offsets):
            difference = (
                self._words[offset:][positions] ^ self._words[offset:][other_positions]
            )
            mismatch_idx = np.flatnonzero(difference)
            mask = difference[mismatch_idx]
            for shift in (1, 2, 4, 8, 16, 32):
                mask |= mask >> shift
            bits[mismatch_idx] = 8 * offset + np.bitwise_count(~mask).astype(np.int64)
        return bits
