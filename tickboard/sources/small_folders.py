"""Size-tiered compaction policy for the small folders written by micro-batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable

SMALL_BYTES = 16 * 1024 * 1024
MERGED_AT_ONCE = 16


def select_folders_to_compact(
    folder_sizes: dict[str, int], get_partition: Callable[[str], Hashable]
) -> list[str]:
    """Return the folders in each size tier that has at least ``MERGED_AT_ONCE`` members.

    Folders in a partition share a tier if their byte sizes have the same number of hex digits. A
    row is therefore rewritten only a few times before its folder is no longer small, and a
    partition keeps at most a few dozen small folders, however many batches are written to it.
    """
    tiers = defaultdict(list)
    for folder, size in folder_sizes.items():
        tiers[get_partition(folder), len(f"{size:x}")].append(folder)
    return [
        folder
        for tier in tiers.values()
        if len(tier) >= MERGED_AT_ONCE
        for folder in tier
    ]
