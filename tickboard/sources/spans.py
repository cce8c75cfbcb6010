"""Time ranges affected by a batch, used to prune the data that a job reads and rewrites."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock

# One partition per UTC date from 1970 through 2099. Other times and nulls go to the null partition.
_MAX_PARTITION_TIME_MS = 4_102_444_799_999
_MAX_FILTER_RANGES = 64


def partition_date(time_column: str) -> Column:
    """Return the partition value for ``time_column``: its UTC date, or null if out of range."""
    return F.when(
        F.col(time_column).between(0, _MAX_PARTITION_TIME_MS),
        clock.utc_date(time_column),
    )


def day_start(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * clock.DAY_MS


@dataclass(frozen=True)
class TimeRanges:
    """Inclusive ranges of epoch milliseconds, with a flag for including null timestamps."""

    ranges: tuple[tuple[int, int], ...] = ()
    has_null: bool = False

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> TimeRanges:
        """Compute the min/max range of ``time_column`` for each date partition in ``df``."""
        stats_df = df.groupBy(partition_date(time_column)).agg(
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
            F.bool_or(F.isnull(time_column)),
        )
        partition_stats = stats_df.collect()
        ranges = sorted(
            (start, end) for _, start, end, _ in partition_stats if start is not None
        )
        return cls(tuple(ranges), any(has_null for *_, has_null in partition_stats))

    @classmethod
    def touching(cls, partitions: set[date | None]) -> TimeRanges:
        """Build time ranges that overlap exactly the given partitions."""
        starts = sorted(map(day_start, partitions - {None}))
        return cls(
            tuple((start, start + clock.DAY_MS - 1) for start in starts),
            None in partitions,
        )

    def __bool__(self) -> bool:
        return bool(self.ranges) or self.has_null

    def __or__(self, other: TimeRanges) -> TimeRanges:
        return TimeRanges(self.ranges + other.ranges, self.has_null or other.has_null)

    def widened(self, before_ms: float = 0, after_ms: float = 0) -> TimeRanges:
        """Return a copy with every range extended. Either amount may be infinite."""
        ranges = [
            (
                max(start - before_ms, clock.EARLIEST_MS),
                min(end + after_ms, clock.LATEST_MS),
            )
            for start, end in self.ranges
        ]
        return TimeRanges(tuple(ranges), self.has_null)

    def touch(self, partition: date | None) -> bool:
        """Return whether these time ranges overlap ``partition``."""
        if partition is None:
            out_of_bounds = (
                start < 0 or end > _MAX_PARTITION_TIME_MS for start, end in self.ranges
            )
            return self.has_null or any(out_of_bounds)
        day_start_ms = day_start(partition)
        return any(
            start < day_start_ms + clock.DAY_MS and end >= day_start_ms
            for start, end in self.ranges
        )

    def may_hold(self, start_column: str, end_column: str | None = None) -> Column:
        """Build a pushdown predicate that matches at least the rows overlapping any range.

        A row is an instant, or an interval from ``start_column`` to ``end_column``. False positives
        are possible, so use the predicate only for data skipping, never for correctness.
        """
        ranges = self.ranges
        if len(ranges) > _MAX_FILTER_RANGES:
            ranges = [
                (min(start for start, _ in ranges), max(end for _, end in ranges))
            ]
        predicates = [
            (F.col(end_column or start_column) >= start) & (F.col(start_column) <= end)
            for start, end in ranges
        ]
        return reduce(
            operator.or_,
            predicates,
            F.isnull(start_column) if self.has_null else F.lit(False),
        )

    def rows_within(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter ``df`` to exactly the rows within the ranges. Requires at least one range.

        Large sets of ranges are split across several scans so that each predicate stays exact.
        """
        merged: list[tuple[int, int]] = []
        for start, end in sorted(self.ranges):
            if merged and start <= merged[-1][1]:
                start = merged[-1][0]
                end = max(end, merged.pop()[1])
            merged.append((start, end))
        chunk_size = _MAX_FILTER_RANGES
        chunks = (
            TimeRanges(tuple(merged[i : i + chunk_size]))
            for i in range(0, len(merged), chunk_size)
        )
        return reduce(
            lambda a, b: a.union(b),
            (df.filter(chunk.may_hold(time_column)) for chunk in chunks),
        )


UNDATED_TIME_RANGES = TimeRanges(
    ((clock.EARLIEST_MS, -1), (_MAX_PARTITION_TIME_MS + 1, clock.LATEST_MS))
)
